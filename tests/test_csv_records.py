import os
import tracemalloc

import pyarrow as pa
import pytest
from helpers import reference_records

from eventstrata.sinks.raw_zone import _copier
from eventstrata.sources.csv_records import _scanner, scan_csv
from eventstrata.operators.validation import rejected_records, validate_files

FILES_SCHEMA = "file_id BIGINT, body BINARY"

# Made-up delivered files covering the dialect's corners.
ODD_BODIES = {
    1: b"event_id,event_type,event_ts,payload\n1,click,2026-01-02 03:04:05,{}\n",
    2: b"\xef\xbb\xbfevent_id,event_type,event_ts,payload\r\n1,a,2026-01-02 03:04:05,x\r\n",
    3: b'event_type,event_id,payload,event_ts\nview,7,"a ""q"", b\nline two",2026-1-2 3:4:5\n',
    4: b"event_id,event_type,event_ts,payload,extra\n\n1,a,2026-01-02 03:04:05\n2,b,2026-01-02 03:04:05,p,e,f\n",
    5: b"event_id,event_type,event_ts,payload,event_id\n1,a,2026-01-02 03:04:05,p,2\n",
    6: b"event_id,event_type,event_ts\n1,a,2026-01-02 03:04:05\n",
    7: b"",
    8: b"event_id,event_type,event_ts,payload\n",
    9: b"event_id,event_type,event_ts,payload\n1,a,2026-01-02 03:04:05,\xff\xfe\n",
    10: b'event_id,event_type,event_ts,payload\n1,a,2026-02-30 00:00:00,C:\\temp\\x\n2,"b"c,2026-01-02T03:04:05,"NULL"\n',
    11: b'event_id,event_type,event_ts,payload\n, , ,\n"",,2026-01-01 00:00:00,"open quote\n',
}


def test_odd_bodies_match_python_csv(spark):
    files = spark.createDataFrame(list(ODD_BODIES.items()), FILES_SCHEMA)
    expected = sorted((r for fid, b in ODD_BODIES.items() for r in reference_records(fid, b)), key=repr)
    got = sorted((tuple(r) for r in scan_csv(files).collect()), key=repr)
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_delivered_files_match_python_csv(spark, data_root, folder):
    files = spark.read.parquet(os.path.join(data_root, folder, "batch_files.parquet"))
    expected = []
    for r in files.select("file_id", "body").collect():
        expected += reference_records(r.file_id, bytes(r.body))
    got = [tuple(r) for r in scan_csv(files).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_validation_counts(spark):
    files = spark.createDataFrame(list(ODD_BODIES.items()), FILES_SCHEMA)
    verdicts = {r.file_id: r for r in validate_files(files).collect()}
    assert verdicts[1].accepted and verdicts[3].accepted and verdicts[5].accepted
    assert not verdicts[2].accepted and verdicts[2].n_missing_field == 1  # BOM hides event_id
    assert verdicts[4].n_missing_field == 1 and verdicts[4].n_rows == 2
    assert verdicts[6].n_missing_field == 1  # no payload column
    assert not verdicts[7].accepted and verdicts[7].n_rows == 0
    assert not verdicts[8].accepted and verdicts[8].n_rows == 0
    assert not verdicts[9].accepted and (verdicts[9].n_rows, verdicts[9].n_bad_ts) == (0, 0)
    assert verdicts[10].n_bad_ts == 2 and verdicts[10].n_missing_field == 0
    assert verdicts[11].n_bad_ts == 1  # ' ' is present and invalid
    reasons = {(r.file_id, r.record_no): r.reason for r in rejected_records(files).collect()}
    assert reasons[(4, 1)] == "missing_field" and reasons[(10, 2)] == "bad_ts"
    assert (4, 2) not in reasons and not any(fid == 9 for fid, _ in reasons)


def test_require_valid_raises_for_a_rejected_file(spark):
    import pytest

    from eventstrata.operators.validation import require_valid

    files = spark.createDataFrame(list(ODD_BODIES.items()), FILES_SCHEMA)
    require_valid(validate_files(files.where("file_id IN (1, 3, 5)")))
    with pytest.raises(ValueError, match="not accepted"):
        require_valid(validate_files(files))


@pytest.mark.parametrize("step", ["scan", "land"])
def test_memory_does_not_grow_with_the_files_of_a_batch(step, workdir):
    body = b"event_id,event_type,event_ts,payload,made_up\n" + b"1,click,2026-01-02 03:04:05,{},x\n" * 8000

    def peak(n):
        batch = pa.record_batch({"file_id": range(n), "raw_object_key": [f"{n}/{i}" for i in range(n)], "body": [body] * n})
        work = _copier(workdir) if step == "land" else _scanner("body", ["file_id"], extra=True)
        tracemalloc.start()
        rows = sum(part.num_rows for part in work([batch]))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows == n
        return most

    peak(1)
    assert peak(32) < 1.5 * peak(8)
