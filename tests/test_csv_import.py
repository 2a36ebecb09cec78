import os
import tempfile

from shiftwatch.sources.csv_logs import import_csv_logs, parse_csv
from shiftwatch.sources.tables import read_latest

# Made up for the test: columns in another order, a line break in a field, a short record and bad values.
BOOKINGS = '''lead_time,worker_id,shift_id,action_id,created_at
12.25,"W ""1"", x",S1,"A
1",2023-05-01 07:00:00.123456
soon, W2 ,,A2,TBD
1.5,W3
'''


def test_csv_import_types_values_and_keeps_broken_records(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "bookings.csv")
    with open(path, "w") as f:
        f.write(BOOKINGS)
    rows = import_csv_logs(spark, {"booking_log": path}, os.path.join(folder, "out")).collect()
    got = {r.action_id: (r.source, r.shift_id, r.worker_id, str(r.created_at), r.lead_time) for r in rows}
    assert got == {
        "A\n1": ("booking_log", "S1", 'W "1", x', "2023-05-01 07:00:00.123456", 12.25),
        "A2": ("booking_log", None, " W2 ", "None", None),
    }
    assert [r.record.strip() for r in read_latest(spark, f"{folder}/out/booking_log_broken").collect()] == ["1.5,W3"]
    counts = {r["column"]: r["unparseable"] for r in read_latest(spark, f"{folder}/out/booking_log_unparseable").collect()}
    assert counts == {"action_id": 0, "shift_id": 0, "worker_id": 0, "created_at": 1, "lead_time": 1}


def test_files_with_other_column_orders_and_special_numbers(spark):
    folder = tempfile.mkdtemp(prefix="csv files-")
    files = {
        "a.csv": "action_id,shift_id,worker_id,created_at,lead_time\nA1,S1,W1,2023-05-01 07:00:00,NaN\nA2,S2,W2,,-Infinity\n",
        "b.csv": "lead_time,worker_id,action_id,created_at,shift_id\n1.5,W3,A3,,S3\n",
        "c.csv": "worker_id,action_id,created_at,shift_id\nW4,A4,,S4\n",
    }
    os.mkdir(os.path.join(folder, "in"))
    for name, text in files.items():
        with open(os.path.join(folder, "in", name), "w") as f:
            f.write(text)
    rows = import_csv_logs(spark, {"booking_log": f"{folder}/in"}, f"{folder}/out").collect()
    got = {r.action_id: (r.shift_id, r.worker_id, str(r.lead_time)) for r in rows}
    assert got == {
        "A1": ("S1", "W1", "nan"), "A2": ("S2", "W2", "-inf"), "A3": ("S3", "W3", "1.5"), "A4": ("S4", "W4", "None"),
    }


def test_large_csv_file_is_parsed_by_several_tasks(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "bookings.csv")
    with open(path, "w") as f:
        f.write("action_id,worker_id\n" + "".join(f'A{i},"W ""{i}"", x"\n' for i in range(20_000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        parsed = parse_csv(spark, path)
        assert parsed.rdd.getNumPartitions() > 1
        assert {(r.action_id, r.worker_id) for r in parsed.collect()} == {(f"A{i}", f'W "{i}", x') for i in range(20_000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
