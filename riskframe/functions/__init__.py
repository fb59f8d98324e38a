"""Column expressions: validity checks, model scores, metrics, hash buckets, periods, captions."""
