"""The leaderboards of the season report as numbered CSV lines, in the report's order.

The other results are sets of rows; these ten are read from top to bottom, so
their lines are sorted over all files and numbered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clutchspark.operators.numbering import number_rows
from clutchspark.plans.report import analysis_result

#: The sort keys of each analysis, "-" for descending. Remaining columns settle ties.
SORT_KEYS = {
    "player_clutch_rate": ["-clutch_numbers", "-clutch_success_rate"],
    "team_clutch_totals": ["-clutch_numbers"],
    "side_dominance": ["map", "side"],
    "composition_efficiency": ["-win_rate"],
    "most_played_maps": ["-total_played"],
    "player_progression": ["player", "tournament", "stage"],
    "grand_final_results": ["tournament"],
    "composition_history": ["team", "map"],
    "top_agent_per_map": ["map"],
    "top_agent_per_role": ["role"],
}


def csv_line(df: DataFrame) -> Column:
    """A row's values joined by commas: nulls as NULL, doubles with two decimals, text quoted where needed."""
    def field(name: str, kind: str) -> Column:
        value = F.col(f"`{name}`")
        if kind in ("double", "float"):
            text = F.format_string("%.2f", value)
        else:
            text = value.cast("string")
            quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
            text = F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)
        return F.when(value.isNull(), "NULL").otherwise(text)

    return F.concat_ws(",", *[field(*column) for column in df.dtypes])


def sorted_lines(df: DataFrame, keys: list[str]) -> DataFrame:
    """line_number and line of every row, sorted by ``keys`` and then by the other columns, nulls first."""
    names = [k.lstrip("-") for k in keys]
    order = [F.desc(n) if k.startswith("-") else F.asc(n) for k, n in zip(keys, names)]
    order += [F.asc(c) for c in df.columns if c not in names]
    numbered = number_rows(df.withColumn("_line", csv_line(df)), order, "_number")
    return numbered.select(F.col("_number").alias("line_number"), F.col("_line").alias("line"))


def sorted_season_report(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each leaderboard as text files under ``<out_dir>/analysis=<name>`` and return all lines.

    Read in order of their names, the files of a leaderboard hold its lines in
    order. Returns analysis, line_number (from 1, without gaps) and line.
    """
    parts = [sorted_lines(analysis_result(name, tables), keys).select(F.lit(name).alias("analysis"), "line_number", "line")
             for name, keys in SORT_KEYS.items()]
    lines = reduce(DataFrame.unionByName, parts)
    (lines.repartitionByRange("analysis", "line_number").sortWithinPartitions("analysis", "line_number")
     .select("analysis", "line").write.mode("overwrite").partitionBy("analysis").text(out_dir))
    return lines
