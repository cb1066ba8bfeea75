"""Text that CSV files tend to change is read back as it was."""

from __future__ import annotations

from clutchspark.plans.report import read_csv, write_csv
from clutchspark.session import new_run_dir


def test_text_reads_back(spark):
    texts = [" lead", "trail ", "a\nb", 'say "x"', "a,b", "é", "", None, "\ttab"]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    path = new_run_dir(spark, "csv")
    write_csv(df, path)
    assert sorted((r.k, r.text) for r in read_csv(spark, path, df.schema).collect()) == list(enumerate(texts))
