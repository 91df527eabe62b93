"""Tables of sums by period that follow late, corrected and new rows.

A fact table is reduced to sums per period, one partition each.  Every partition
carries a fingerprint of the rows it was made from, so a later run finds the
periods whose rows have changed, whenever those rows arrived, and replaces only
these partitions.  A run that was stopped leaves whole partitions, and the next
one goes on from there."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.sinks import declare_table

PERIOD, FINGERPRINT = "period", "source_fingerprint"
UNDATED = "undated"


def month_of(date_col: str) -> Column:
    """A date's month as text; ``UNDATED`` without a date."""
    return F.coalesce(F.date_format(date_col, "yyyy-MM"), F.lit(UNDATED))


def in_month(date_col: str, month: str) -> Column:
    """Whether a date lies in a month, as a range that a Parquet scan can use."""
    if month == UNDATED:
        return F.col(date_col).isNull()
    start = F.to_date(F.lit(f"{month}-01"))
    return (F.col(date_col) >= start) & (F.col(date_col) < F.add_months(start, 1))


class PeriodSums:
    """Sums of the ``values`` of ``facts`` by ``keys`` and month of ``date_col``,
    stored in the catalog table ``name``.

    Sums keep the names and types of their columns, so that they can stand in
    for the facts wherever these are summed by the same keys."""

    def __init__(self, name: str, facts: DataFrame, date_col: str, keys: Sequence[str], values: Sequence[str]):
        self.name, self.facts, self.date_col = name, facts.select(date_col, *keys, *values), date_col
        self.keys, self.values = list(keys), list(values)

    def _sums(self, rows: DataFrame, fingerprint: str | None) -> DataFrame:
        types = {f.name: f.dataType for f in rows.schema.fields}
        return (rows.groupBy(*self.keys).agg(*[F.sum(v).cast(types[v]).alias(v) for v in self.values])
                .withColumn(FINGERPRINT, F.lit(fingerprint).cast("string")))

    def table(self) -> DataFrame:
        """The stored sums of all periods; empty before the first merge."""
        schema = self._sums(self.facts, None).withColumn(PERIOD, F.lit("")).schema
        return declare_table(self.facts.sparkSession, self.name, schema, PERIOD)

    def changed(self) -> dict[str, str | None]:
        """The periods whose rows differ from those last merged, in order, with
        the fingerprint of their rows (none where all rows are gone)."""
        digest = F.sum(F.xxhash64(*self.facts.columns).cast("decimal(38,0)"))
        arrived = self.facts.groupBy(month_of(self.date_col).alias(PERIOD)).agg(
            F.concat_ws(":", F.count(F.lit(1)), digest).alias(FINGERPRINT))
        found = {r[PERIOD]: r[FINGERPRINT] for r in arrived.collect()}
        merged = {r[PERIOD]: r[FINGERPRINT] for r in self.table().select(PERIOD, FINGERPRINT).distinct().collect()}
        return {p: found.get(p) for p in sorted({*found, *merged}) if found.get(p) != merged.get(p)}

    def merge(self, period: str, fingerprint: str | None) -> None:
        """Replace the sums of one period by those of its present rows."""
        sums = self._sums(self.facts.where(in_month(self.date_col, period)), fingerprint)
        self.facts.sparkSession.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION ({PERIOD} = '{period}') SELECT * FROM {{sums}}", sums=sums)
