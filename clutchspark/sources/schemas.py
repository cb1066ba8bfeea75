"""Declared schemas of the nine season tables.

Tables are always read with these schemas, never inferred, so a feed that
changes a type fails at load time instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

S, I, L, D, T = StringType(), IntegerType(), LongType(), DoubleType(), TimestampType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


ROUNDS_KILLS = _schema(
    ("kill_id", L), ("game_id", L), ("match_id", L), ("tournament", S), ("stage", S),
    ("map", S), ("round_number", I), ("eliminator", S), ("eliminator_team", S),
    ("eliminated", S), ("eliminated_team", S), ("kill_type", S), ("kill_time", T),
    ("ingested_at", T))

OVERVIEW = _schema(
    ("game_id", L), ("tournament", S), ("stage", S), ("match_type", S), ("map", S),
    ("player", S), ("team", S), ("agent", S), ("side", S), ("rating", D),
    ("average_combat_score", I), ("kills", I), ("deaths", I), ("assists", I),
    ("kast", S), ("average_damage_per_round", I), ("headshot_pct", S),
    ("first_kills", I), ("first_deaths", I))

KILLS_STATS = _schema(
    ("game_id", L), ("tournament", S), ("stage", S), ("map", S), ("player", S),
    ("team", S), ("agent", S), ("_2k", I), ("_3k", I), ("_4k", I), ("_5k", I),
    ("_1v1", I), ("_1v2", I), ("_1v3", I), ("_1v4", I), ("_1v5", I))

PLAYERS_STATS = _schema(
    ("tournament", S), ("stage", S), ("player", S), ("teams", S), ("agents", S),
    ("rounds_played", I), ("rating", D), ("average_combat_score", I), ("kills", I),
    ("deaths", I), ("assists", I), ("first_kills", I), ("first_deaths", I),
    ("average_damage_per_round", I))

SCORES = _schema(
    ("match_id", L), ("tournament", S), ("stage", S), ("match_type", S),
    ("match_name", S), ("team_a", S), ("team_b", S), ("team_a_score", I),
    ("team_b_score", I), ("match_result", S), ("played_at", T))

MAPS_SCORES = _schema(
    ("game_id", L), ("match_id", L), ("tournament", S), ("stage", S),
    ("match_type", S), ("map", S), ("team_a", S), ("team_b", S),
    ("team_a_score", I), ("team_a_attacker_score", I), ("team_a_defender_score", I),
    ("team_b_score", I), ("team_b_attacker_score", I), ("team_b_defender_score", I),
    ("duration", S), ("played_at", T))

WIN_LOSS_METHODS_COUNT = _schema(
    ("tournament", S), ("stage", S), ("match_type", S), ("map", S), ("team", S),
    ("eliminations", I), ("detonated", I), ("defused", I), ("time_expiry", I),
    ("defused_failed", I), ("detonation_denied", I))

TEAMS_PICKED_AGENTS = _schema(
    ("tournament", S), ("stage", S), ("match_type", S), ("map", S), ("team", S),
    ("agent", S), ("total_wins_by_map", I), ("total_maps_played", I))

MAPS_STATS = _schema(("tournament", S), ("stage", S), ("map", S))

SEASON_SCHEMAS: dict[str, StructType] = {
    "rounds_kills": ROUNDS_KILLS,
    "overview": OVERVIEW,
    "kills_stats": KILLS_STATS,
    "players_stats": PLAYERS_STATS,
    "scores": SCORES,
    "maps_scores": MAPS_SCORES,
    "win_loss_methods_count": WIN_LOSS_METHODS_COUNT,
    "teams_picked_agents": TEAMS_PICKED_AGENTS,
    "maps_stats": MAPS_STATS,
}

# Columns whose NULLs make a row incomplete for the load report.
REQUIRED_KEYS = ("tournament", "stage", "map")
