"""Parameters and failure modes of jobs beyond their registered defaults."""

import pytest

from compare import diff
from landfall.plans import users


@pytest.mark.parametrize("t", ["2023-09-01 00:00:00", "2024-03-01 00:00:00", "2020-01-01 00:00:00"])
def test_users_as_of_each_moment(spark, odd, t):
    sql = users.USERS_AS_OF_SQL.replace("2023-09-01 00:00:00", t)
    assert diff(users.users_as_of(spark, odd, t), odd, sql) is None


def test_integrity_check_can_fail_after_writing(spark, odd):
    report = users.check_history_integrity(spark, odd)
    if report.isEmpty():
        pytest.skip("no broken history in these tables")
    with pytest.raises(users.HistoryIntegrityError):
        users.check_history_integrity(spark, odd, fail_on_problems=True)


def test_load_users_file_by_id_matches_default(spark, sf0001):
    first = users.users_files(spark, sf0001, with_seq=False).orderBy("landed_at", "file_id").first()["file_id"]
    a = sorted(map(tuple, users.load_users_file(spark, sf0001).collect()))
    b = sorted(map(tuple, users.load_users_file(spark, sf0001, file_id=first).collect()))
    assert a == b
