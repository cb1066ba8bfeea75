"""The season report: the 27 analyses run together, written as tables or CSV.

``SEASON_ANALYSES`` lists the analyses in report order with the tables each
one reads. ``run_season_report`` writes every result as its own Parquet table
and skips tables already committed, so a stopped run resumes where it ended.
``export_results_csv`` writes every result as headerless CSV and checks each
folder by reading it back.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clutchspark.plans import awards, maps, players, teams, trends
from clutchspark.session import cut_lineage

Analysis = tuple[Callable[..., DataFrame], tuple[str, ...]]

SEASON_ANALYSES: dict[str, Analysis] = {
    "top_fraggers": (players.top_fraggers, ("players_stats",)),
    "consistency_rating": (players.consistency_rating, ("players_stats",)),
    "agent_specialization": (players.agent_specialization, ("players_stats", "scores")),
    "player_clutch_rate": (players.player_clutch_rate, ("kills_stats",)),
    "first_blood_impact": (players.first_blood_impact, ("players_stats",)),
    "damage_efficiency": (players.damage_efficiency, ("players_stats",)),
    "team_clutch_totals": (teams.team_clutch_totals, ("kills_stats",)),
    "side_dominance": (teams.side_dominance, ("maps_scores",)),
    "composition_efficiency": (teams.composition_efficiency, ("teams_picked_agents",)),
    "map_control_defense": (teams.map_control_defense, ("win_loss_methods_count",)),
    "map_control_attack": (teams.map_control_attack, ("win_loss_methods_count",)),
    "map_win_patterns": (maps.map_win_patterns, ("maps_scores",)),
    "map_duration_range": (maps.map_duration_range, ("maps_scores",)),
    "most_played_maps": (maps.most_played_maps, ("maps_stats",)),
    "player_progression": (trends.player_progression, ("players_stats",)),
    "grand_final_results": (trends.grand_final_results, ("scores",)),
    "composition_history": (trends.composition_history, ("teams_picked_agents",)),
    "key_player_award": (awards.key_player_award, ("rounds_kills",)),
    "clutch_player_award": (awards.clutch_player_award, ("rounds_kills",)),
    "entry_fragger_award": (awards.entry_fragger_award, ("players_stats",)),
    "assist_award": (awards.assist_award, ("players_stats",)),
    "kd_mvp_award": (awards.kd_mvp_award, ("players_stats",)),
    "defender_award": (awards.defender_award, ("overview",)),
    "attacker_award": (awards.attacker_award, ("overview",)),
    "damage_award": (awards.damage_award, ("overview",)),
    "top_agent_per_map": (awards.top_agent_per_map, ("teams_picked_agents",)),
    "top_agent_per_role": (awards.top_agent_per_role, ("teams_picked_agents",)),
}


def analysis_result(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    function, inputs = SEASON_ANALYSES[name]
    return function(*[tables[t] for t in inputs])


def _committed(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def _counts(spark: SparkSession, frames: dict[str, DataFrame], column: str) -> DataFrame:
    parts = [df.agg(F.lit(name).alias("analysis"), F.count(F.lit(1)).alias(column))
             for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def run_season_report(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                      names: list[str] | None = None) -> DataFrame:
    """Write each analysis to ``<out_dir>/<name>`` as Parquet; return row counts.

    A table whose ``_SUCCESS`` marker exists is not written again, so a restart
    after a stop only writes the missing analyses. An empty result still
    writes a table carrying its schema. The returned frame reads the counts
    back from the written tables.
    """
    written = {}
    for name in names or list(SEASON_ANALYSES):
        path = f"{out_dir}/{name}"
        if not _committed(spark, path):
            result = analysis_result(name, tables)
            result.write.mode("overwrite").parquet(path)
        written[name] = spark.read.parquet(path)
    return _counts(spark, written, "row_count")


CSV_OPTIONS = {
    "header": "false",
    "nullValue": "NULL",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Headerless UTF-8 CSV, ``NULL`` for nulls, quotes doubled inside quoted values."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS, multiLine=True).schema(schema).csv(path)


def export_results_csv(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                       names: list[str] | None = None) -> DataFrame:
    """Write each analysis as a CSV folder, read it back and compare; return line counts.

    Each analysis is computed once, into a table in the shared folder that the
    CSV files are written from and compared with. The comparison counts every
    row on both sides; any difference raises an error naming the analysis.
    """
    written = {}
    for name in names or list(SEASON_ANALYSES):
        path = f"{out_dir}/{name}"
        result = cut_lineage(analysis_result(name, tables))
        write_csv(result, path)
        back = read_csv(spark, path, result.schema)
        written[name] = back
        sides = result.select("*", F.lit(1).alias("_side")).unionByName(back.select("*", F.lit(-1).alias("_side")))
        differs = sides.groupBy(*result.columns).agg(F.sum("_side").alias("_surplus")).where("_surplus <> 0")
        if not differs.isEmpty():
            raise ValueError(f"CSV export of {name} does not read back to the same rows")
    return _counts(spark, written, "lines_written")


def _report_counts_sql(column: str) -> str:
    from clutchspark.plans import awards as a, maps as m, players as p, teams as t, trends as r
    statements = {
        "top_fraggers": p.TOP_FRAGGERS_SQL, "consistency_rating": p.CONSISTENCY_RATING_SQL,
        "agent_specialization": p.AGENT_SPECIALIZATION_SQL, "player_clutch_rate": p.PLAYER_CLUTCH_RATE_SQL,
        "first_blood_impact": p.FIRST_BLOOD_IMPACT_SQL, "damage_efficiency": p.DAMAGE_EFFICIENCY_SQL,
        "team_clutch_totals": t.TEAM_CLUTCH_TOTALS_SQL, "side_dominance": t.SIDE_DOMINANCE_SQL,
        "composition_efficiency": t.COMPOSITION_EFFICIENCY_SQL,
        "map_control_defense": t.MAP_CONTROL_DEFENSE_SQL, "map_control_attack": t.MAP_CONTROL_ATTACK_SQL,
        "map_win_patterns": m.MAP_WIN_PATTERNS_SQL, "map_duration_range": m.MAP_DURATION_RANGE_SQL,
        "most_played_maps": m.MOST_PLAYED_MAPS_SQL, "player_progression": r.PLAYER_PROGRESSION_SQL,
        "grand_final_results": r.GRAND_FINAL_RESULTS_SQL, "composition_history": r.COMPOSITION_HISTORY_SQL,
        "key_player_award": a.KEY_PLAYER_AWARD_SQL, "clutch_player_award": a.CLUTCH_PLAYER_AWARD_SQL,
        "entry_fragger_award": a.ENTRY_FRAGGER_AWARD_SQL, "assist_award": a.ASSIST_AWARD_SQL,
        "kd_mvp_award": a.KD_MVP_AWARD_SQL, "defender_award": a.DEFENDER_AWARD_SQL,
        "attacker_award": a.ATTACKER_AWARD_SQL, "damage_award": a.DAMAGE_AWARD_SQL,
        "top_agent_per_map": a.TOP_AGENT_PER_MAP_SQL, "top_agent_per_role": a.TOP_AGENT_PER_ROLE_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS analysis, count(*) AS {column} FROM ({sql.strip()})"
        for name, sql in statements.items())


SEASON_REPORT_RUN_SQL = _report_counts_sql("row_count")
EXPORT_RESULTS_CSV_SQL = _report_counts_sql("lines_written")
