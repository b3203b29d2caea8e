"""Manifests, token alignment and main texts against plain versions; all texts and pages are made up for the tests."""

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterflow import session
from meterflow.llm import alignment, byte_bpe, main_text, manifest

VOCABULARIES = os.environ["TOKENIZER_DIR"]


# ------------------------------------------------------------------ manifest

def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, i):
    out = []
    for level in levels[:-1]:
        first = i // 3 * 3
        out.append(("".join(level[first:i]), "".join(level[i + 1:first + 3])))
        i //= 3
    return out


def test_leaf_digest_frames_values(spark):
    row = spark.createDataFrame([("né", None, 7)], "a string, b string, c int")
    assert row.select(manifest.leaf_digest("a", "b", "c")).first()[0] == sha("3:né-1:7")


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 2, "é": 3, "b": 4}, {"hot": 2200, "b": 730, "c": 27, "": 1}])
def test_proofs_equal_those_of_plain_trees(spark, sizes):
    rows = [(g, None if i == 0 else i // 2, f"{g}{i // 2}", "extra") for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "source string, id int, text string, path string").repartition(5)
    leaves = df.withColumn("leaf", manifest.leaf_digest("id", "text"))
    proved = manifest.prove(leaves, "source", "id", "leaf", session.work_dir(spark, "manifest"))
    found = Counter((r.source, r.id, r.leaf, r.subroot, r.root, tuple((s.before, s.after) for s in r.path), r.folded)
                    for r in proved.withColumn("folded", manifest.fold("leaf", "path")).collect())

    framed = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: sorted(((i is not None, i or 0, sha(framed(i), framed(t))) for s, i, t, _ in rows if s == g)) for g in order}
    trees = {g: tree([leaf for *_, leaf in own[g]]) for g in order}
    top = tree([trees[g][-1][0] for g in order])
    want = Counter()
    for place, g in enumerate(order):
        for i, (known, number, leaf) in enumerate(own[g]):
            proof = siblings(trees[g], i) + siblings(top, place)
            want[g, number if known else None, leaf, trees[g][-1][0], top[-1][0], tuple(proof), top[-1][0]] += 1
    assert found == want


def test_a_changed_leaf_leads_to_another_root_and_no_rows_to_no_proofs(spark):
    df = spark.range(10).select("id", F.lit("s").alias("source"), manifest.leaf_digest("id").alias("leaf"))
    proved = manifest.prove(df, "source", "id", "leaf", session.work_dir(spark, "manifest"))
    changed = F.when(F.col("id") == 4, manifest.leaf_digest(F.lit("x"))).otherwise(F.col("leaf"))
    assert {r.id for r in proved.where(manifest.fold(changed, "path") != F.col("root")).collect()} == {4}
    assert manifest.prove(df.where("false"), "source", "id", "leaf", session.work_dir(spark, "manifest")).count() == 0


# ----------------------------------------------------------------- alignment

def test_groups_and_links_equal_a_walk_over_both_tokenizers(spark):
    texts = [None, "", " ", "one two, three!", "  two  spaces \n\n next\tline ", "naïve café — 東京で", "<s> <|endoftext|> ▁x", "\x00\x1c! \x85a",
             "a" * 3000, "word " * 4000, "one two, three!", "end \n", "�", "ends in space "]
    pieces_file = f"{VOCABULARIES}/piece_bpe_32k.model"
    df = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "id int, text string, groups string, n_a int").repartition(3)
    aligned = alignment.align(df, byte_bpe.read_vocabulary(f"{VOCABULARIES}/byte_bpe_50k.json"), pieces_file)
    found = {r.row.id: r for r in alignment.with_link_counts(aligned, session.work_dir(spark, "alignment")).collect()}

    first, second = Tokenizer.from_file(f"{VOCABULARIES}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=pieces_file)
    first.encode_special_tokens = True
    sizes = {i: len(token) for token, i in byte_bpe.read_vocabulary(f"{VOCABULARIES}/byte_bpe_50k.json").items()}
    spelled = [alignment.piece_bytes(second.id_to_piece(i)) for i in range(second.get_piece_size())]
    links, groups = {}, {}
    for i, text in enumerate(texts):
        a, b = first.encode(" " + (text or "")).ids, second.encode(text or "")
        links[i], groups[i] = [], []
        if not text or b"".join(spelled[x] for x in b) != (" " + text).encode():
            continue
        owner = [[k for k, x in enumerate(ids) for _ in range(size(x))] for ids, size in ((a, sizes.get), (b, lambda x: len(spelled[x])))]
        overlaps = list(dict.fromkeys(zip(*owner)))
        links[i] = [(a[x], b[y]) for x, y in overlaps]
        for x, y in overlaps:
            if not groups[i] or x not in groups[i][-1][0] and y not in groups[i][-1][1]:
                groups[i].append(({}, {}))
            groups[i][-1][0][x], groups[i][-1][1][y] = a[x], b[y]
    count = Counter(pair for own in links.values() for pair in own)
    most = {}
    for (_, y), n in count.items():
        most[y] = max(n, most.get(y, 0))
    for i in range(len(texts)):
        text = ";".join(",".join(map(str, x.values())) + "|" + ",".join(map(str, y.values())) for x, y in groups[i])
        row = found[i]
        assert (row.row.groups, row.row.n_a) == ("x", 5)
        assert (row.groups, row.n_groups, row.n_links) == (text, len(groups[i]), len(links[i])), texts[i]
        assert (row.n_a, row.n_b) == (sum(len(x) for x, _ in groups[i]), sum(len(y) for _, y in groups[i]))
        assert (row.n_best, row.count_sum) == (sum(count[p] == most[p[1]] for p in links[i]), sum(count[p] for p in links[i]))
    assert found[3].n_links and found[8].n_groups
    empty = alignment.align(df.where("false"), byte_bpe.read_vocabulary(f"{VOCABULARIES}/byte_bpe_50k.json"), pieces_file)
    assert alignment.with_link_counts(empty, session.work_dir(spark, "alignment")).count() == 0


# ----------------------------------------------------------------- main text

LONG = "The committee met on Tuesday to discuss the new budget, which had been delayed twice since the spring. " * 3
PAGES = [
    (f"""<html><body class="has-sidebar"><div id="cookie-banner">We use cookies. <a href=x>OK</a></div><header><a href=/>Home</a></header>
      <nav><a>News</a></nav><main><h1>Budget\n passes</h1><p>{LONG}</p><p>Yes.</p><aside>Read more</aside><form><label>Email</label></form>
      <p>It passed &amp; will&nbsp;hold.<br>Soon.</p></main><div class="comments"><article>{LONG}</article></div><footer>&copy; 2024</footer>""",
     ["Budget passes", " ".join(LONG.split()), "Yes.", "It passed & will hold. Soon."]),
    (f"<div><a>Home</a></div><div>{LONG}</div><div>{LONG}</div><div><a>About us</a> | <a>Contact</a></div>", [" ".join(LONG.split())] * 2),
    ("<article><p>One<p><b>Two<script>var a = '</p>no'</script></article><!-- <p>no</p>", ["One", "Two"]),
    (None, []), ("", []), (" \n", []), ("<p", []), ("<div>" * 20_000 + "</p>" * 20_000, []),
    ("<article>" + f"<p>{LONG}</p>" * 3000 + "</article>", [" ".join(LONG.split())] * 3000),
]


def test_main_texts_of_pages(spark):
    df = spark.createDataFrame([(i, h, "old") for i, (h, _) in enumerate(PAGES)], "id int, html string, TEXT string")
    found = {r.id: r.text for r in main_text.extract(df).select("id", "text").collect()}
    for i, (_, blocks) in enumerate(PAGES):
        assert found[i] == "\n".join(blocks)
    assert main_text.extract(df.where("false")).count() == 0


def test_the_tree_judges_layouts_with_other_lengths():
    tree_of_blocks = main_text.grow(*main_text.labelled_blocks())
    x, y = main_text.labelled_blocks(seed=5)
    assert ((main_text.judge(tree_of_blocks, x) >= 0.5) == y).mean() > 0.97
