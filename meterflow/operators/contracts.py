"""Contract terms held as CRM custom fields (an attribute bag per task).

Each CRM task carries `custom_fields`, an array of (id, name, value,
type_config.options). Terms are read by exact field name; when a task repeats
a name, the last occurrence in array order counts. Values are text: integer
terms accept integer literals only ('120.5' is not one) and default to 0.
The consumption rate is 0.50 when the field is absent but 0 when it is
present without a usable value. Dropdown fields hold a zero-based index into
their option list. All of this is per-row array work, so no shuffle is
needed until tasks are reduced to one per account number.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.columns import int_literal

# Names of the CRM custom fields the billing run reads and writes.
ACCOUNT = "Account #"
PRIOR_MONTH = "Robocorp Prior Month"
LIFETIME = "Robocorp Lifetime"
RATE = "Rate"
INCLUDED = "Included Consumption"
CONSUMPTION_RATE = "Consumption Rate"
BILL_DAY = "Day to Bill"
SERVICE_TYPE = "Service Type"
CLIENT_TYPE = "Type"
BILLING_CC = "Billing CC"

DEFAULT_CONSUMPTION_RATE = Decimal("0.50")
RATE_TYPE = "decimal(18,4)"
BILLING_TERMS = ("monthly_rate", "included_minutes", "consumption_rate", "bill_day")


def field(name: str, fields: str = "custom_fields") -> Column:
    """The last custom field called `name`, or null when the task has none."""
    return F.try_element_at(F.filter(F.col(fields), lambda f: f["name"] == F.lit(name)), F.lit(-1))


def int_term(name: str) -> Column:
    return F.coalesce(int_literal(field(name)["value"]), F.lit(0)).cast("bigint")


def consumption_rate_term() -> Column:
    f = field(CONSUMPTION_RATE)
    return (F.when(f.isNull(), F.lit(DEFAULT_CONSUMPTION_RATE))
            .otherwise(F.coalesce(f["value"].try_cast(RATE_TYPE), F.lit(Decimal("0"))))
            .cast(RATE_TYPE))


def dropdown(name: str) -> tuple[Column, Column]:
    """(option name, decode failed) of a zero-based dropdown field."""
    f = field(name)
    idx = int_literal(f["value"])
    options = f["type_config"]["options"]
    size = F.coalesce(F.size(options), F.lit(0))
    ok_index = idx.isNotNull() & (idx >= 0) & (idx < size)
    failed = f.isNotNull() & ~F.coalesce(ok_index, F.lit(False))
    label = F.when(f.isNotNull() & ok_index, F.get(options, idx.cast("int"))["name"])
    return label, failed


def task_terms(crm_tasks: DataFrame, *keys: str) -> DataFrame:
    """Typed terms of every CRM task (one row per task, account may be null), with the task's own columns `keys`."""
    service, service_bad = dropdown(SERVICE_TYPE)
    client_type, client_bad = dropdown(CLIENT_TYPE)
    return crm_tasks.select(
        *keys, F.col("id").alias("task_id"), "seq",
        field(ACCOUNT)["value"].alias("account_number"),
        int_term(LIFETIME).alias("lifetime_minutes"),
        int_term(RATE).alias("monthly_rate"),
        int_term(INCLUDED).alias("included_minutes"),
        consumption_rate_term().alias("consumption_rate"),
        int_literal(field(BILL_DAY)["value"]).alias("bill_day_value"),
        field(BILLING_CC)["value"].alias("billing_cc"),
        field(PRIOR_MONTH)["id"].alias("prior_field_id"),
        field(LIFETIME)["id"].alias("lifetime_field_id"),
        service.alias("service_type"), client_type.alias("client_type"),
        (~(service_bad | client_bad)).alias("decode_ok"),
    )


def first_task_per_account(crm_tasks: DataFrame, *keys: str) -> DataFrame:
    """One row per non-null account number: the lowest-seq task's terms, plus how many tasks carry it.

    With `keys`, such as a snapshot's time, one row per account number and key.
    """
    terms = task_terms(crm_tasks, *keys).where(F.col("account_number").isNotNull())
    cols = [c for c in terms.columns if c not in ("account_number", *keys)]
    return (terms.groupBy("account_number", *keys)
            .agg(F.min_by(F.struct(*cols), F.col("seq")).alias("t"), F.count("*").alias("task_count"))
            .select("account_number", *keys, "t.*", "task_count"))


def _bill_day() -> Column:
    return F.coalesce(F.col("bill_day_value").try_cast("int"), F.lit(0))


def contract_terms(crm_tasks: DataFrame) -> DataFrame:
    """Typed contract terms per account number, first task per account winning."""
    first = first_task_per_account(crm_tasks)
    return first.select(
        "account_number", "task_id", "lifetime_minutes", "monthly_rate", "included_minutes",
        "consumption_rate", _bill_day().alias("bill_day"),
        "billing_cc", "prior_field_id", "lifetime_field_id")


def contract_changes(snapshots: DataFrame) -> DataFrame:
    """Every billing term of an account that differs from the CRM snapshot just before.

    An account that a snapshot lacks has no terms there, so it vanishes with
    the first snapshot that lacks it and is new with the one that has it
    again. Each account meets only the snapshots around those that have it.
    """
    times = snapshots.select("snapshot_at").distinct()
    in_time = Window.orderBy("snapshot_at")  # one row per snapshot
    times = times.select("snapshot_at", F.lag("snapshot_at").over(in_time).alias("previous"), F.lead("snapshot_at").over(in_time).alias("next"))
    amount = lambda c: c.cast("decimal(24,4)")
    terms = F.struct(*[amount(F.col(c)).alias(c) for c in BILLING_TERMS[:-1]], amount(_bill_day()).alias(BILLING_TERMS[-1]))
    held = first_task_per_account(snapshots, "snapshot_at").select("account_number", "snapshot_at", terms.alias("terms")).join(times, "snapshot_at")

    of_account = Window.partitionBy("account_number").orderBy("snapshot_at")
    around = held.withColumns({"held_before": F.lag("snapshot_at").over(of_account), "held_next": F.lead("snapshot_at").over(of_account),
                               "old": F.lag("terms").over(of_account)})
    none = F.lit(None).cast(held.schema["terms"].dataType)
    step = lambda at, before, old, new: F.struct(at.alias("changed_at"), before.alias("previous_at"), old.alias("old"), new.alias("new"))
    arrived = step(F.col("snapshot_at"), F.col("previous"), F.when(F.col("held_before") == F.col("previous"), F.col("old")).otherwise(none), F.col("terms"))
    left = step(F.col("next"), F.col("snapshot_at"), F.col("terms"), none)
    vanished = F.col("next").isNotNull() & ~F.col("held_next").eqNullSafe(F.col("next"))
    steps = around.select("account_number", F.inline(F.array_compact(F.array(
        F.when(F.col("previous").isNotNull(), arrived), F.when(vanished, left)))))
    values = F.array(*[F.struct(F.lit(c).alias("term"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in BILLING_TERMS])
    return (steps.select("account_number", "changed_at", "previous_at", F.inline(values))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("account_number", "changed_at", "term", "previous_at", "old_value", "new_value"))


def dropdown_decode(crm_tasks: DataFrame) -> DataFrame:
    """Service type and client type per account, resolved from zero-based option indexes."""
    return first_task_per_account(crm_tasks).select(
        "account_number", "service_type", "client_type", "decode_ok")


def field_option_catalog(crm_tasks: DataFrame) -> DataFrame:
    """Every option of every dropdown or label field: field id, option id, place and display name.

    When tasks disagree about a field's options, the lowest-seq task counts.
    """
    fields = crm_tasks.select("seq", F.explode("custom_fields").alias("f")).where(
        F.col("f.type_config.options").isNotNull())
    options = fields.select(
        "seq", F.col("f.id").alias("field_id"), F.col("f.name").alias("field_name"),
        F.posexplode("f.type_config.options").alias("position", "o"))
    flat = options.select(
        "seq", "field_id", "field_name", F.col("o.id").alias("option_id"), "position",
        F.coalesce("o.label", "o.name").alias("option_name"))
    return (flat.groupBy("field_id", "option_id")
            .agg(F.min_by(F.struct("field_name", "position", "option_name"), F.struct("seq", "position")).alias("v"))
            .select("field_id", "v.field_name", "option_id", F.col("v.position").cast("int").alias("position"),
                    "v.option_name"))


def client_contract_join(clients: DataFrame, crm_tasks: DataFrame) -> DataFrame:
    """Each client's terms from the first CRM task whose account number equals its client number.

    Matching is exact text (a leading space does not match). Unmatched clients
    get rate 0, included 0, consumption rate 0.50 and bill day 0 and are flagged.
    """
    first = first_task_per_account(crm_tasks)
    joined = clients.join(first, clients["client_number"] == first["account_number"], "left")
    matched = F.col("task_id").isNotNull()
    return joined.select(
        "client_number",
        matched.alias("matched"),
        "task_id",
        F.coalesce("monthly_rate", F.lit(0)).cast("bigint").alias("monthly_rate"),
        F.coalesce("included_minutes", F.lit(0)).cast("bigint").alias("included_minutes"),
        F.coalesce("consumption_rate", F.lit(DEFAULT_CONSUMPTION_RATE)).cast(RATE_TYPE).alias("consumption_rate"),
        F.coalesce(F.col("bill_day_value").try_cast("int"), F.lit(0)).alias("bill_day"),
        # Kept for the billing run; dropped by the client_contract_join job.
        F.col("bill_day_value"), "lifetime_minutes", "billing_cc", "prior_field_id", "lifetime_field_id",
        "service_type", "client_type", F.coalesce("decode_ok", F.lit(True)).alias("decode_ok"),
    )


def crm_account_conflicts(crm_tasks: DataFrame, clients: DataFrame) -> DataFrame:
    """Account numbers on several CRM tasks, and in-scope clients no task carries."""
    first = first_task_per_account(crm_tasks)
    duplicates = first.where(F.col("task_count") >= 2).select(
        F.lit("duplicate_account").alias("issue"), F.col("account_number").alias("account"),
        F.col("task_count").cast("bigint").alias("task_count"), F.col("task_id").alias("winning_task_id"))
    missing = clients.join(first, clients["client_number"] == first["account_number"], "left_anti").select(
        F.lit("missing_account").alias("issue"), F.col("client_number").alias("account"),
        F.lit(0).cast("bigint").alias("task_count"), F.lit(None).cast("string").alias("winning_task_id"))
    return duplicates.unionByName(missing)
