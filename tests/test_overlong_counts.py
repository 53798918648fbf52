"""Only documents containing an oversized count are rewritten before parsing."""

from pyspark.sql.functions import col

from scorebook.cricket.layouts import truncate_oversized_counts
from scorebook.operators.frames import create_small_df


def test_truncates_counts_over_18_digits_after_rlike_precheck(spark):
    unchanged = [
        '{"over": 7}',
        f'{{"total": {"9" * 18}}}',
        f'{{"match_id": {"9" * 30}}}',
    ]
    expected = dict(zip(unchanged, unchanged)) | {
        f'{{"total": -1{"0" * 18}}}': f'{{"total": -1{"0" * 17}}}'
    }
    input_df = create_small_df(
        spark, [{"text": text} for text in expected], "text STRING"
    )
    truncated_col = truncate_oversized_counts(col("text"))
    assert dict(input_df.select("text", truncated_col).collect()) == expected
    assert str(truncated_col).lower().index("rlike") < str(truncated_col).lower().index(
        "regexp_replace"
    )
