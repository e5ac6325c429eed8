"""Account jobs: save accounts keyed by email, read them back, scan in key order, count.

``member_accounts`` is the users file in file order; ``line_no`` is the write
order, so a later line under the same email overwrites an earlier one.
Emails compare exactly: a different case or a leading space is another key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyframes.operators.keyed import delete_keys, get_by_keys, latest_by_key
from keyframes.operators.ordering import with_position
from keyframes.sinks.tables import save_table
from keyframes.sources.tables import read_table

ACCOUNT_COLUMNS = ["email", "forename", "surname", "password"]

# Accounts after all saves: the last line per exact email.
ACCOUNTS_SQL = """
SELECT email, forename, surname, password FROM member_accounts
QUALIFY row_number() OVER (PARTITION BY email ORDER BY line_no DESC) = 1
"""


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    saves = read_table(spark, data_dir, "member_accounts")
    return latest_by_key(saves, ["email"], "line_no", ACCOUNT_COLUMNS[1:])


def find_accounts(table: DataFrame, emails: DataFrame) -> DataFrame:
    """Full records for a batch of emails; a miss returns no row."""
    return get_by_keys(table, emails, "email")


def delete_accounts(table: DataFrame, emails: DataFrame) -> DataFrame:
    """The table without the given emails; unknown emails are no-ops."""
    return delete_keys(table, emails, "email")


UPSERT_ACCOUNTS_SQL = ACCOUNTS_SQL


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts saved in line order, last write per email winning, written as table accounts."""
    return save_table(accounts(spark, data_dir), "accounts").select(*ACCOUNT_COLUMNS)


SCAN_ORDERED_SQL = f"""
WITH a AS ({ACCOUNTS_SQL})
SELECT row_number() OVER (ORDER BY email)::BIGINT AS position, email, forename, surname, password FROM a
"""


def scan_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved accounts numbered in ascending byte order of email, as a full key scan returns them."""
    return with_position(accounts(spark, data_dir).select(*ACCOUNT_COLUMNS), ["email"])


COUNT_USERS_WITH_FORENAME_SQL = f"""
WITH a AS ({ACCOUNTS_SQL})
SELECT count(forename)::BIGINT AS users_with_forename FROM a
"""


def count_users_with_forename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with a forename ('' counts), reported as a job metric; rows are discarded."""
    metric = Observation("users_with_forename")
    observed = accounts(spark, data_dir).observe(metric, F.count("forename").alias("users_with_forename"))
    observed.write.format("noop").mode("overwrite").save()
    value = metric.get["users_with_forename"]
    return spark.range(1).select(F.lit(value).cast("bigint").alias("users_with_forename"))
