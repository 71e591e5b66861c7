"""Setup tables (orgs and lookup codes), and helpers for joining them to large tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, expr, lit

from millbook.operators.joins import join_skewed, build_unique_lookup

# The date-to-period range join uses bins of 2^5 days. Dates outside 1900-2200 are clamped to the first or last bin.
_BIN_BITS = 5
_BINNED_DAYS = ("DATE '1900-01-01'", "DATE '2200-12-31'")


class UnknownPeriodError(LookupError):
    """Raised when no calendar period matches the given code or date."""


class Setup:
    """Joins against the setup tables. They don't grow with data volume, so they are broadcast if verified `small`."""

    def __init__(self, orgs: DataFrame, lookups: DataFrame, small: bool) -> None:
        # Coalesce small tables to one partition so they can be aggregated and joined to each other without a shuffle.
        self.orgs = orgs.coalesce(1) if small else orgs
        self.lookups = lookups.coalesce(1) if small else lookups
        self.small = small

    def attach(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: str | Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Join `df` to `lookup_df`, which may be broadcast and so must derive only from the setup tables."""
        if self.small:
            return df.join(
                broadcast(lookup_df), on if isinstance(on, str) else list(on), how
            )
        return join_skewed(df, lookup_df, on, how)

    def look_up(
        self, df: DataFrame, key_expr: str, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Add the columns of `lookup_df` by joining its `code` to the SQL expression `key_expr`."""
        keyed_df = df.withColumn("_code", expr(key_expr))
        return self.attach(
            keyed_df, lookup_df.withColumnRenamed("code", "_code"), "_code", how
        ).drop("_code")

    def codes(self, lookup_type: str) -> DataFrame:
        """Return the lookups of the given type, including disabled ones."""
        return self.lookups.filter(f"lookup_type = '{lookup_type}'")

    def caseless(self, lookup_type: str, name: str) -> DataFrame:
        """Return each upper-cased `code` with its description as `name`, excluding codes that differ only in case."""
        codes_df = self.codes(lookup_type).selectExpr(
            "upper(code) AS code", f"description AS {name}"
        )
        return (
            build_unique_lookup(codes_df, ["code"])
            .filter("matches = 1")
            .drop("matches")
        )

    def with_org(self, df: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
        """Add the given org columns by joining on `org_id`."""
        return self.attach(df, self.orgs.select("org_id", *columns), "org_id", how)

    def in_orgs(self, df: DataFrame, condition: Column | str) -> DataFrame:
        """Filter to rows whose org satisfies `condition`."""
        return self.attach(
            df, self.orgs.filter(condition).select("org_id"), "org_id", "left_semi"
        )

    def of_class(self, txns: DataFrame, *classes: str) -> DataFrame:
        """Filter to transactions whose type belongs to one of `classes`, and add `txn_class`."""
        txn_types_df = self.codes("TXN_TYPE").filter(col("txn_class").isin(*classes))
        return self.attach(
            txns,
            txn_types_df.selectExpr("code AS type_code", "txn_class"),
            "type_code",
            "inner",
        )

    def with_period(
        self, df: DataFrame, date_expr: str, name: str = "period", how: str = "left"
    ) -> DataFrame:
        """Add `<name>_code` and `<name>_status` for the period that contains a date or timestamp.

        Each period is exploded into the date bins it overlaps, which turns the range join into an equi-join.
        Periods don't overlap, so this yields at most one row per period plus one for each of the 3,500 bins.
        That bound also holds for open-ended periods.
        """

        def to_bin(day: str) -> str:
            return f"shiftright(unix_date(least(greatest({day}, {_BINNED_DAYS[0]}), {_BINNED_DAYS[1]})), {_BIN_BITS})"

        periods_df = self.codes("PERIOD").filter("start_date <= end_date")
        bins_df = periods_df.selectExpr(
            f"code AS {name}_code",
            f"tag AS {name}_status",
            "start_date AS _first",
            "end_date AS _last",
            f"explode(sequence({to_bin('start_date')}, {to_bin('end_date')})) AS _bin",
        )
        dated_df = df.withColumn("_day", expr(f"CAST({date_expr} AS date)"))
        join_condition = expr(
            f"{to_bin('_day')} = _bin AND _day BETWEEN _first AND _last"
        )
        joined_df = dated_df.join(
            broadcast(bins_df) if self.small else bins_df, join_condition, how
        )
        return joined_df.drop("_day", "_bin", "_first", "_last")

    def checked_period(self, code: str) -> str:
        """Validate a period code against the calendar and return it. Any code is accepted if the calendar is empty."""
        if self.codes("PERIOD").agg(bool_or(col("code") == code)).first()[0] is False:
            raise UnknownPeriodError(f"There is no period {code!r}")
        return code

    def period_on(self, day: date) -> str:
        """Return the code of the period that contains `day`."""
        matching_df = self.codes("PERIOD").filter(
            lit(day).between(col("start_date"), col("end_date"))
        )
        if (code := matching_df.agg(F.min("code")).first()[0]) is None:
            raise UnknownPeriodError(f"No period covers {day}")
        return code

    def with_vendor_name(self, df: DataFrame) -> DataFrame:
        """Add `vendor_name`, which is null for unknown suppliers."""
        vendors_df = self.codes("SUPPLIER").selectExpr(
            "code AS vendor_num", "description AS vendor_name"
        )
        return self.attach(df, vendors_df, "vendor_num")
