"""Tables kept from their contract alone, and users who are one person."""

import datetime as dt

from landfall.operators import scd2
from landfall.operators.contracts import USERS, ColumnSpec, TableContract
from landfall.plans.described import described_versions, load_described_files
from landfall.plans.split_users import split_users
from pyspark.sql import functions as F

DAY = lambda d: dt.datetime(2024, 1, d)
BORN = dt.date(1990, 1, 1)


def test_users_contract_gives_what_the_users_load_gives(spark):
    steps = spark.createDataFrame(
        [
            (1, DAY(1), 1, "a@x", "Ann", BORN), (1, DAY(1), 2, "b@x", "Bo", BORN), (1, DAY(1), 3, "a@x", "Later line", BORN),
            (2, DAY(2), 1, "a@x", "Ann", BORN), (3, DAY(3), 1, "a@x", "Anne", BORN), (3, DAY(3), 2, "c@x", "Cy", BORN),
            (4, DAY(4), 1, "a@x", "Ann", BORN),
        ],
        "step int, as_of timestamp_ntz, line_no int, email string, name string, date_of_birth date",
    )
    got = described_versions(steps, USERS)
    changes = scd2.apply_user_steps(spark.createDataFrame([], scd2.DIM_SCHEMA), steps.where("name <> 'Later line'"), 1)
    last = changes.groupBy("id").agg(F.max_by(F.struct(*scd2.DIM_COLUMNS), "batch_id").alias("r")).select("r.*")
    assert got.columns == last.columns and got.count() == 5
    assert sorted(map(str, got.collect())) == sorted(map(str, last.collect()))


def test_a_table_without_code_of_its_own(spark, tmp_path):
    contract = TableContract("shelves", tuple(
        ColumnSpec(name, i, kind, True, role)
        for i, (name, kind, role) in enumerate([
            ("shelf", "int", "business_key"), ("colour", "string", "tracked"),
            ("since", "timestamp_ntz", "valid_from"), ("till", "timestamp_ntz", "valid_to"), ("version", "int", "version"),
        ])
    ))
    (tmp_path / "one.csv").write_text("colour,shelf\nred,1\nblue,2\n,3\n")
    (tmp_path / "two.csv").write_text("shelf,extra,colour\n1,x,green\nno number,x,red\n2,,blue\n")
    files = spark.createDataFrame(
        [(f"{tmp_path}/one.csv", 1, DAY(1)), (f"{tmp_path}/two.csv", 2, DAY(2))], "path string, step int, as_of timestamp_ntz"
    )
    got = load_described_files(spark, files, contract, f"{tmp_path}/out").collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[-1])) == [
        (1, "red", DAY(1), DAY(2), 1), (1, "green", DAY(2), None, 2), (2, "blue", DAY(1), None, 1)
    ]
    rejects = spark.read.parquet(f"{tmp_path}/out/rejects").select("step", "line_no", "reasons").collect()
    assert sorted(map(tuple, rejects)) == [(1, 3, ["colour"]), (2, 2, ["shelf"])]


def test_users_of_one_person_are_found_through_chains(spark):
    people = [
        ("ann@x", "Ann", BORN), (" ANN@x ", "A.", BORN), ("ann@y", "A.", BORN), ("bo@x", "Bo", BORN), ("bo@x", "Bo", BORN),
        ("cy@x", None, BORN), ("cy@y", None, BORN), ("É@x", "E", None), ("é@x", "E", None), (None, "Bo", BORN),
    ]
    got = split_users(spark.createDataFrame(people, "email string, name string, date_of_birth date")).collect()
    assert sorted(r["email"] for r in got) == [" ANN@x ", "ann@x", "ann@y"]
    assert {r["person_id"] for r in got} == {min(r["user_id"] for r in got)} and {r["n_users"] for r in got} == {3}
