"""Random small load sequences: the one-pass operators equal applying the
steps one by one, and the resulting histories keep their laws."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.operators import scd2
from landfall.operators.facts import FACT_SCHEMA, apply_fact_steps, fact_with_changes
from simulate import key

EMAILS = ["a@x", "b@x", "A@x", "c@x "]
NAMES = ["Ann", "Bob", None, "ann"]
DOBS = [dt.date(1990, 1, 1), dt.date(1991, 2, 2)]
T0 = dt.datetime(2024, 1, 1)

steps_strategy = st.lists(
    st.dictionaries(st.sampled_from(EMAILS), st.tuples(st.sampled_from(NAMES), st.sampled_from(DOBS)), max_size=4),
    min_size=1,
    max_size=4,
)
stored_strategy = st.lists(
    st.tuples(st.sampled_from(EMAILS), st.sampled_from(NAMES[:2]), st.integers(1, 3), st.booleans()),
    max_size=5,
)


def _simulate(stored, steps):
    table = {r["id"]: dict(r) for r in stored}
    next_id = max(table, default=0) + 1
    for i, lines in enumerate(steps, start=1):
        as_of = T0 + dt.timedelta(days=i)
        cur = {}
        for r in table.values():
            if r["is_current"]:
                c = cur.get(r["email"])
                if c is None or (r["version_number"], r["id"]) > (c["version_number"], c["id"]):
                    cur[r["email"]] = r
        opened = []
        for email, (name, dob) in lines.items():
            c = cur.get(email)
            if c is None:
                opened.append(dict(user_id=key(email), name=name, email=email, date_of_birth=dob, version_number=1))
            elif (c["name"], c["date_of_birth"]) != (name, dob):
                table[c["id"]] = dict(c, effective_end_date=as_of, is_current=False)
                opened.append(dict(user_id=c["user_id"], name=name, email=email, date_of_birth=dob,
                                   version_number=c["version_number"] + 1))
        for o in sorted(opened, key=lambda o: (o["user_id"], o["email"])):
            table[next_id] = dict(o, id=next_id, effective_start_date=as_of, effective_end_date=None, is_current=True)
            next_id += 1
        top = {}
        for r in table.values():
            if r["is_current"]:
                top[r["user_id"]] = max(top.get(r["user_id"], 0), r["version_number"])
        table = {k: r for k, r in table.items() if not (r["is_current"] and r["version_number"] < top[r["user_id"]])}
    return sorted(tuple(r[c] for c in scd2.DIM_COLUMNS) for r in table.values())


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(stored=stored_strategy, steps=steps_strategy)
def test_user_steps_equal_sequential_loads(spark, stored, steps):
    hist_rows = [
        dict(id=i + 1, user_id=key(e), name=n, email=e, date_of_birth=DOBS[0], effective_start_date=T0,
             effective_end_date=None if cur else T0, is_current=cur, version_number=v)
        for i, (e, n, v, cur) in enumerate(stored)
    ]
    hist = spark.createDataFrame([tuple(r[c] for c in scd2.DIM_COLUMNS) for r in hist_rows], scd2.DIM_SCHEMA)
    step_rows = [
        (i, T0 + dt.timedelta(days=i), e, n, d) for i, lines in enumerate(steps, start=1) for e, (n, d) in lines.items()
    ]
    step_df = spark.createDataFrame(step_rows, "step int, as_of timestamp_ntz, email string, name string, date_of_birth date")
    changes = scd2.apply_user_steps(hist, step_df, scd2.next_ids_start(hist))
    rows = hist.select(*scd2.DIM_COLUMNS, F.lit(0).alias("batch_id")).unionByName(changes.select(*scd2.DIM_COLUMNS, "batch_id"))
    latest = F.max_by(F.struct(*scd2.DIM_COLUMNS[1:]), "batch_id").alias("r")
    after = rows.groupBy("id").agg(latest).select("id", "r.*")
    dead = scd2.purge_after(hist, changes).select("id")
    final = after.join(dead, "id", "left_anti") if steps else after
    got = sorted(tuple(r) for r in final.select(*scd2.DIM_COLUMNS).collect())
    assert got == _simulate(hist_rows, steps)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    stored=st.dictionaries(st.integers(1, 5), st.sampled_from([1.0, 2.0, -0.5]), max_size=4),
    steps=st.lists(st.dictionaries(st.integers(1, 6), st.sampled_from([1.0, 2.0, 3.0]), max_size=4), min_size=1, max_size=4),
)
def test_fact_steps_equal_sequential_upserts(spark, stored, steps):
    day = dt.datetime(2024, 5, 1)
    table = {i: dict(id=i, user_id="u", amount=a, transaction_date=day, created_at=T0, updated_at=None) for i, a in stored.items()}
    stored_df = spark.createDataFrame([tuple(r.values()) for r in table.values()], FACT_SCHEMA)
    step_rows = []
    for s, lines in enumerate(steps, start=1):
        as_of = T0 + dt.timedelta(days=s)
        for i, a in lines.items():
            step_rows.append((i, s, as_of, "u", a, day))
            old = table.get(i)
            if old is None:
                table[i] = dict(id=i, user_id="u", amount=a, transaction_date=day, created_at=as_of, updated_at=as_of)
            elif old["amount"] != a:
                table[i] = dict(old, amount=a, updated_at=as_of)
    step_df = spark.createDataFrame(
        step_rows, "id long, step int, as_of timestamp_ntz, user_id string, amount double, transaction_date timestamp_ntz"
    )
    final = fact_with_changes(stored_df, apply_fact_steps(stored_df, step_df))
    assert sorted(tuple(r) for r in final.collect()) == sorted(tuple(r.values()) for r in table.values())
