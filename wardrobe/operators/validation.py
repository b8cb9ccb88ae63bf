"""Table-wide validation: the register's column constraints as violation rows.

A check returns one row per violation: ``(table_name, row_key, column_name, rule)``.
Row-level rules of one table (required, width, phone, email, house number, postal
code, value sets, positive price, parse) are evaluated in a single scan: each rule
contributes an optional struct to an array, the array is compacted and exploded, so
clean rows produce nothing and no shuffle is needed. Primary keys need one
aggregation per table; foreign keys one anti-join per relationship.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardrobe.functions import rules
from wardrobe.functions.parsing import failed, parse_day, parse_price
from wardrobe.sources.schemas import (
    DOMAINS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    RAW_SCHEMAS,
    REQUIRED,
    TABLE_NAMES,
    WIDTHS,
)
from wardrobe.sources.tables import Tables

VIOLATION_COLUMNS = ("table_name", "row_key", "column_name", "rule")

RULES = ("required", "width", "phone", "email", "house_number", "postal_code",
         "domain", "positive", "parse", "primary_key", "foreign_key")


@dataclass(frozen=True)
class Check:
    """One row-level rule on one column: ``fails`` is true for a violating row."""

    column: str
    rule: str
    fails: Column


def row_key(table: str) -> Column:
    """A row's key as text: the id in decimal, the category name, or two parts joined by '|'."""
    keys = PRIMARY_KEYS[table]
    if len(keys) == 1:
        return F.col(keys[0]).cast("string")
    return F.concat(F.col(keys[0]).cast("string"), F.lit("|"), F.col(keys[1]).cast("string"))


def _is_text(table: str, column: str) -> bool:
    return isinstance(RAW_SCHEMAS[table][column].dataType, StringType)


def row_checks(table: str, wanted: Iterable[str] = RULES) -> list[Check]:
    """The row-level checks of ``table`` for the rules in ``wanted``."""
    wanted = set(wanted)
    checks: list[Check] = []
    if "required" in wanted:
        checks += [Check(c, "required", rules.missing(c, _is_text(table, c))) for c in REQUIRED[table]]
    if "width" in wanted:
        checks += [Check(c, "width", rules.too_wide(c, n)) for c, n in WIDTHS.get(table, {}).items()]
        if table == "products":
            checks.append(Check("price", "width", rules.violates(rules.fits_money(rules.money("price")))))
    if table in ("customers", "employees"):
        if "phone" in wanted:
            checks.append(Check("phone", "phone", rules.violates(rules.phone_ok("phone"))))
        if "email" in wanted:
            checks.append(Check("email", "email", rules.violates(rules.email_ok("email"))))
    if table == "customers":
        if "house_number" in wanted:
            checks.append(Check("house_no", "house_number", rules.violates(rules.house_number_ok("house_no"))))
        if "postal_code" in wanted:
            checks.append(Check("postal_code", "postal_code", rules.violates(rules.postal_code_ok("postal_code"))))
    if table == "products" and "domain" in wanted:
        checks += [Check(c, "domain", rules.violates(rules.one_of(c, values))) for c, values in DOMAINS.items()]
    if "positive" in wanted:
        if table == "products":
            checks.append(Check("price", "positive", rules.violates(rules.positive_ok(rules.money("price")))))
        elif table == "rentals":
            checks.append(Check("price", "positive", rules.violates(rules.positive_ok(parse_price("price")))))
    if table == "rentals" and "parse" in wanted:
        checks.append(Check("rented_at", "parse", failed("rented_at", parse_day("rented_at"))))
        checks.append(Check("price", "parse", failed("price", parse_price("price"))))
    return checks


def failing_rules(checks: list[Check]) -> Column:
    """Array of ``struct(column_name, rule)`` for the checks a row fails (empty when clean)."""
    hits = [F.when(c.fails, F.struct(F.lit(c.column).alias("column_name"), F.lit(c.rule).alias("rule")))
            for c in checks]
    if not hits:
        return F.array().cast("array<struct<column_name:string,rule:string>>")
    return F.array_compact(F.array(*hits))


def row_violations(df: DataFrame, table: str, checks: list[Check]) -> DataFrame:
    """One row per (row, failing check), in a single map-side pass over ``df``."""
    return (df.select(row_key(table).alias("row_key"), F.explode(failing_rules(checks)).alias("v"))
              .select(F.lit(table).alias("table_name"), "row_key",
                      F.col("v.column_name").alias("column_name"), F.col("v.rule").alias("rule")))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_rows(t: Tables, wanted: Iterable[str], tables: Iterable[str] = TABLE_NAMES) -> DataFrame:
    """Row-level violations of the given rules over the given tables."""
    wanted = tuple(wanted)
    frames = []
    for table in tables:
        checks = row_checks(table, wanted)
        if checks:
            frames.append(row_violations(t.table(table), table, checks))
    return _union(frames)


def duplicate_keys(df: DataFrame, table: str) -> DataFrame:
    """Key values held by two or more rows (null key parts ignored), with their count."""
    keys = PRIMARY_KEYS[table]
    present = df.select(*keys).dropna(subset=list(keys))
    return (present.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), row_key(table).alias("row_key"),
                    F.lit(",".join(keys)).alias("column_name"), F.lit("primary_key").alias("rule"),
                    "occurrences"))


def check_primary_keys(t: Tables) -> DataFrame:
    return _union([duplicate_keys(t.table(name), name) for name in TABLE_NAMES])


def orphans(child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no parent row."""
    parent_keys = parent.select(F.col(parent_column).alias("_parent_key"))
    return (child.filter(F.col(column).isNotNull())
            .join(parent_keys, F.col(column) == F.col("_parent_key"), "left_anti")
            .select(F.lit(child_table).alias("table_name"), row_key(child_table).alias("row_key"),
                    F.lit(column).alias("column_name"), F.lit("foreign_key").alias("rule")))


def check_foreign_keys(t: Tables) -> DataFrame:
    return _union([orphans(t.table(c), c, col, t.table(p), pcol) for c, col, p, pcol in FOREIGN_KEYS])


def validation_summary(t: Tables) -> DataFrame:
    """Violations and distinct affected rows per (table, column, rule) over every check."""
    everything = _union([
        check_rows(t, ("required", "width", "phone", "email", "house_number", "postal_code",
                       "domain", "positive", "parse")),
        check_primary_keys(t).select(*VIOLATION_COLUMNS),
        check_foreign_keys(t),
    ])
    return (everything.groupBy("table_name", "column_name", "rule")
            .agg(F.count(F.lit(1)).alias("violations"),
                 (F.count_distinct("row_key")
                  + F.max(F.when(F.col("row_key").isNull(), 1).otherwise(0))).cast("long").alias("rows_affected")))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

def _sql_key(table: str) -> str:
    keys = PRIMARY_KEYS[table]
    if len(keys) == 1:
        return f"CAST({keys[0]} AS VARCHAR)"
    return f"CAST({keys[0]} AS VARCHAR) || '|' || CAST({keys[1]} AS VARCHAR)"


def _sql_select(table: str, column: str, rule: str, fails: str) -> str:
    return (f"SELECT '{table}' AS table_name, {_sql_key(table)} AS row_key, '{column}' AS column_name, "
            f"'{rule}' AS rule FROM {table} WHERE {fails}")


_SQL_PARSED_PRICE = ("CASE WHEN regexp_full_match(price, '-?[0-9]+(,[0-9]{1,2})?') "
                     "THEN TRY_CAST(replace(price, ',', '.') AS DECIMAL(10,2)) END")
_SQL_PARSED_DAY = ("CASE WHEN regexp_full_match(rented_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                   "THEN try_strptime(rented_at, '%Y-%m-%d') END")


def _sql_rule_selects(rule: str) -> list[str]:
    out: list[str] = []
    for table in TABLE_NAMES:
        if rule == "required":
            for c in REQUIRED[table]:
                cond = f"{c} IS NULL OR length({c}) = 0" if _is_text(table, c) else f"{c} IS NULL"
                out.append(_sql_select(table, c, rule, cond))
        elif rule == "width":
            for c, n in WIDTHS.get(table, {}).items():
                out.append(_sql_select(table, c, rule, f"strlen({c}) > {n}"))
            if table == "products":
                out.append(_sql_select(table, "price", rule, "abs(round(price, 2)) >= 100000000"))
        elif rule == "phone" and table in ("customers", "employees"):
            out.append(_sql_select(table, "phone", rule, "NOT regexp_full_match(phone, '\\+?[0-9]+')"))
        elif rule == "email" and table in ("customers", "employees"):
            out.append(_sql_select(table, "email", rule,
                                   "length(email) > 0 AND NOT regexp_full_match(email, "
                                   "'(?s)[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+.[A-Za-z]{2,}')"))
        elif rule == "house_number" and table == "customers":
            out.append(_sql_select(table, "house_no", rule, "NOT regexp_full_match(house_no, '[0-9]+[/\\\\]?[0-9]+')"))
        elif rule == "postal_code" and table == "customers":
            out.append(_sql_select(table, "postal_code", rule, "NOT regexp_full_match(postal_code, '[0-9]{5}')"))
        elif rule == "domain" and table == "products":
            out += [
                _sql_select(table, "size", rule, "size NOT IN ('XS', 'S', 'M', 'L', 'XL', 'XXL', 'UNI')"),
                _sql_select(table, "kind", rule, "kind NOT IN ('accessory', 'costume')"),
                _sql_select(table, "rating", rule, "rating NOT IN (1, 2, 3, 4, 5)"),
                _sql_select(table, "available", rule, "available NOT IN (0, 1)"),
            ]
        elif rule == "positive" and table == "products":
            out.append(_sql_select(table, "price", rule, "round(price, 2) <= 0"))
        elif rule == "positive" and table == "rentals":
            out.append(_sql_select(table, "price", rule, f"({_SQL_PARSED_PRICE}) <= 0"))
        elif rule == "parse" and table == "rentals":
            out.append(_sql_select(table, "rented_at", rule, f"rented_at IS NOT NULL AND ({_SQL_PARSED_DAY}) IS NULL"))
            out.append(_sql_select(table, "price", rule, f"price IS NOT NULL AND ({_SQL_PARSED_PRICE}) IS NULL"))
    return out


def _sql_primary_keys() -> list[str]:
    out = []
    for table in TABLE_NAMES:
        keys = PRIMARY_KEYS[table]
        out.append(
            f"SELECT '{table}' AS table_name, {_sql_key(table)} AS row_key, '{','.join(keys)}' AS column_name, "
            f"'primary_key' AS rule, count(*) AS occurrences FROM {table} "
            f"WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)} GROUP BY {', '.join(keys)} HAVING count(*) > 1")
    return out


def _sql_foreign_keys() -> list[str]:
    return [
        _sql_select(child, col, "foreign_key",
                    f"{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = {child}.{col})")
        for child, col, parent, pcol in FOREIGN_KEYS
    ]


CHECK_REQUIRED_SQL = "\nUNION ALL\n".join(_sql_rule_selects("required"))
CHECK_WIDTH_SQL = "\nUNION ALL\n".join(_sql_rule_selects("width"))
CHECK_PHONE_SQL = "\nUNION ALL\n".join(_sql_rule_selects("phone"))
CHECK_EMAIL_SQL = "\nUNION ALL\n".join(_sql_rule_selects("email"))
CHECK_HOUSE_NUMBER_SQL = "\nUNION ALL\n".join(_sql_rule_selects("house_number"))
CHECK_POSTAL_CODE_SQL = "\nUNION ALL\n".join(_sql_rule_selects("postal_code"))
CHECK_DOMAIN_SQL = "\nUNION ALL\n".join(_sql_rule_selects("domain"))
CHECK_POSITIVE_SQL = "\nUNION ALL\n".join(_sql_rule_selects("positive"))
CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(_sql_primary_keys())
CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(_sql_foreign_keys())

_ALL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [s for rule in ("required", "width", "phone", "email", "house_number", "postal_code", "domain", "positive", "parse")
     for s in _sql_rule_selects(rule)]
    + [f"SELECT table_name, row_key, column_name, rule FROM ({s})" for s in _sql_primary_keys()]
    + _sql_foreign_keys())

VALIDATION_SUMMARY_SQL = f"""
SELECT table_name, column_name, rule, count(*) AS violations,
       count(DISTINCT row_key) + max(CASE WHEN row_key IS NULL THEN 1 ELSE 0 END) AS rows_affected
FROM ({_ALL_VIOLATIONS_SQL}) v GROUP BY table_name, column_name, rule
"""
