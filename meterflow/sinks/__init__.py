"""Writers. Every sink is idempotent: re-running a job for the same key writes nothing new."""
