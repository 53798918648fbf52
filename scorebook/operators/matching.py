"""String matching modes for keys, joins, grouping and comparisons."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate

from scorebook.functions.text import fold_case_and_accents


class Matching(StrEnum):
    """How strings are compared. ``EXACT`` compares code points. ``FOLDED`` ignores only case and accents.

    ``UNICODE_CI_AI`` is the Spark collation. It also equates ß with ss, and full-width letters with regular ones.
    """

    EXACT = "exact"
    FOLDED = "folded"
    UNICODE_CI_AI = "unicode_ci_ai"

    def key(self, text: Column | str) -> Column:
        """Return the comparison and sort key of a string. Select it before using it in a join or an aggregation."""
        text = col(text) if isinstance(text, str) else text
        if self is Matching.EXACT:
            return text
        return (
            fold_case_and_accents(text)
            if self is Matching.FOLDED
            else collate(text, self.name)
        )

    def group(self, df: DataFrame, column: str, *aggregates: Column) -> DataFrame:
        """Group by a string column and aggregate, keeping each group's first spelling in code point order."""
        if self is Matching.EXACT:
            return (
                df.groupBy(column).agg(*aggregates)
                if aggregates
                else df.select(column).distinct()
            )
        return (
            df.groupBy(self.key(column).alias("_key"))
            .agg(F.min(column).alias(column), *aggregates)
            .drop("_key")
        )

    def totals(self, df: DataFrame, column: str, *sums: Column) -> DataFrame:
        """Like :meth:`group`, for sums and counts. Pre-aggregates by exact value so each key is computed only once."""
        subtotals_df = df.groupBy(column).agg(*sums)
        if self is Matching.EXACT:
            return subtotals_df
        return self.group(
            subtotals_df,
            column,
            *[F.sum(total).alias(total) for total in subtotals_df.columns[1:]]
        )

    def join(
        self, left: DataFrame, right: DataFrame, column: str, how: str = "inner"
    ) -> DataFrame:
        """Perform an inner or left join on a string column, keeping the left side's spelling."""
        if self is Matching.EXACT:
            return left.join(right, column, how)
        left, right = (
            side.withColumn("_key", self.key(column)) for side in (left, right)
        )
        return left.join(right.drop(column), "_key", how).drop("_key")


EXACT = Matching.EXACT
