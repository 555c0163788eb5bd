"""Merging the accounts of one person.

Accounts whose emails differ only in case or outer spaces belong together; the
one with the least id stays. Only rows that name a merged account are touched:
they are pointed at the account that stays, and where that makes two rows equal
in a key meant to be unique, the one with the least id is kept. Collisions are
looked for only among keys that a changed row has.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentorloom.plans.lineage import cut_lineage
from mentorloom.schema import COLUMNS, FOREIGN_KEYS, UNIQUE
from mentorloom.sources.tables import Tables

#: Columns that name a user, by table.
USER_COLUMNS: dict[str, list[str]] = {}
for _table, _column, _parent, _ in (*FOREIGN_KEYS, ("uploads", "user_id", "users", False)):
    if _parent == "users":
        USER_COLUMNS.setdefault(_table, []).append(_column)


@dataclass
class Merge:
    accounts: DataFrame            # id, into: every merged account and the one it went into
    tables: dict[str, DataFrame]   # the tables after the merge
    affected: DataFrame            # table_name, id, outcome


def merged_accounts(t: Tables) -> DataFrame:
    """``id``, ``into`` of every account that another one absorbs. Emails that are
    empty without their outer spaces match none."""
    people = t.delivered("users").select("id", F.lower(F.trim("email")).alias("person")).where("person != ''")
    stays = people.groupBy("person").agg(F.min("id").alias("into"), F.max("id").alias("last")).where("into < last")
    return people.join(stays, "person").where("id != into").select("id", "into").distinct()


def _repointed(df: DataFrame, columns: list[str], accounts: DataFrame) -> DataFrame:
    """``df`` with merged ids replaced in ``columns``; ``_moved`` tells which rows changed."""
    names, moved = df.columns, F.lit(False)
    for c in columns:
        df = df.join(accounts.select(F.col("id").alias(f"_old_{c}"), F.col("into").alias(f"_new_{c}")),
                     F.col(c) == F.col(f"_old_{c}"), "left")
        moved = moved | F.col(f"_old_{c}").isNotNull()
    return df.select(*[F.coalesce(f"_new_{c}", c).alias(c) if c in columns else F.col(c) for c in names], moved.alias("_moved"))


def merge_accounts(t: Tables) -> Merge:
    """Merge accounts and everything they own. An affected row is ``merged`` (an account
    that another absorbed), ``repointed`` (changed and kept) or ``dropped`` (equal in a
    unique key to a row with a lower id, one of them changed). Rows that were equal
    before and that no merge changes stay as they are."""
    accounts = cut_lineage(merged_accounts(t))
    tables = {"users": t.users.join(accounts, "id", "left_anti")}
    affected = [accounts.select(F.lit("users").alias("table_name"), "id", F.lit("merged").alias("outcome"))]
    for name, columns in USER_COLUMNS.items():
        rows, key = _repointed(t[name], columns, accounts), list(UNIQUE.get(name, ()))
        changed = rows.where("_moved").select("id", *key)
        if key:
            changed = cut_lineage(changed)
            rivals = rows.select("id", *key).join(changed.select(key).distinct(), key, "left_semi")
            first = rivals.groupBy(key).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
            dropped = cut_lineage(rivals.join(first, key).where("id != first").select("id"))
            rows, changed = rows.join(dropped, "id", "left_anti"), changed.join(dropped, "id", "left_anti")
            affected.append(dropped.select(F.lit(name), "id", F.lit("dropped")))
        affected.append(changed.select(F.lit(name), "id", F.lit("repointed")))
        tables[name] = rows.select(*COLUMNS[name])
    return Merge(accounts, tables, reduce(DataFrame.union, affected))


def write_merge(merge: Merge, out: str) -> None:
    """Write the tables under ``out``, and which account each merged one went into."""
    for name, df in merge.tables.items():
        df.write.parquet(f"{out}/{name}.parquet")
    merge.accounts.write.parquet(f"{out}/merged_accounts.parquet")
