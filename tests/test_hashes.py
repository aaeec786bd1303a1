"""Hash-based jobs recomputed independently in Python from the stored files."""

import hashlib
import math
import os

import pandas as pd

from caliper.plans import ingest_jobs
from caliper.sources.digests import file_digests
from caliper.sources.tables import TABLES


def test_table_fingerprint_matches_python(spark, sf001):
    path = os.path.join(sf001, "patients.parquet")
    import pyarrow.parquet as pq
    table = pq.read_table(path)
    kinds = []
    for field in table.schema:
        t = str(field.type)
        kinds.append("float" if t == "double" else "ts" if t.startswith("timestamp") else "int" if "int" in t else "str")
    cols = [table.column(i).to_pylist() for i in range(table.num_columns)]
    digests = []
    for row in zip(*cols):
        parts = []
        for v, k in zip(row, kinds):
            if v is None:
                parts.append("\\N")
            elif k == "float":
                parts.append("NaN" if math.isnan(v) else f"{v:.6f}")
            elif k == "ts":
                parts.append(pd.Timestamp(v).tz_convert("UTC").strftime("%Y-%m-%d %H:%M:%S.%f"))
            else:
                parts.append(str(v))
        digests.append(hashlib.sha256("|".join(parts).encode("utf-8")).hexdigest())
    expected = hashlib.sha256("".join(d + "\n" for d in sorted(digests)).encode()).hexdigest()
    row = ingest_jobs.table_fingerprint(spark, sf001).collect()[0]
    assert row["n_rows"] == len(digests) and row["sha256"] == expected


def test_dataset_manifest_matches_hashlib(spark, sf001):
    import pyarrow.parquet as pq
    got = {(r["table"], r["file"]): r for r in ingest_jobs.dataset_manifest(spark, sf001).collect()}
    for t in TABLES:
        path = os.path.join(sf001, f"{t}.parquet")
        data = open(path, "rb").read()
        r = got[(t, f"{t}.parquet")]
        assert r["bytes"] == len(data) and r["sha256"] == hashlib.sha256(data).hexdigest()
        assert r["rows"] == pq.ParquetFile(path).metadata.num_rows


def test_files_are_hashed_alike_at_once_and_in_blocks(spark, tmp_path):
    # made-up files; two share a name, and one name needs escaping
    contents = {"a=1/part 1%.bin": b"one" * 5000, "a=2/part 1%.bin": b"two" * 5000, "small.bin": b"x"}
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    expected = sorted((os.path.basename(n), len(c), hashlib.sha256(c).hexdigest()) for n, c in contents.items())
    for whole_bytes in (0, 10, 1 << 20):
        rows = file_digests(spark, str(tmp_path), "*.bin", whole_bytes).collect()
        assert sorted((r.file, r.bytes, r.sha256) for r in rows) == expected and len({r.path for r in rows}) == 3
