"""Runnable jobs: each reads the season tables under a base folder and returns a DataFrame.

A job takes ``(spark, base_dir)``, where ``base_dir`` holds one
``<table>.parquet`` per season table, and returns the analysis result lazily;
the caller decides whether to show, count, write or export it. The analysis
functions themselves (``clutchspark.plans``) take DataFrames, so the same
logic runs on tables from any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clutchspark.operators.dedupe import one_per_key
from clutchspark.plans import (
    agents, awards, calendar, form, impact, kills, lineups, maps, models, players, ratings, records, report, rounds,
    similar, sorted_report, summaries, teams, trends)
from clutchspark.session import cut_lineage, new_run_dir
from clutchspark.sources import kill_table
from clutchspark.sources.schemas import SEASON_SCHEMAS
from clutchspark.streaming import kill_stream
from clutchspark.sources.tables import load_report, load_season, load_table, table_path


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return load_table(spark, name, table_path(base_dir, name))


# Player performance

def top_fraggers(spark: SparkSession, base_dir: str) -> DataFrame:
    return players.top_fraggers(_t(spark, base_dir, "players_stats"))


def consistency_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    return players.consistency_rating(_t(spark, base_dir, "players_stats"))


def agent_specialization(spark: SparkSession, base_dir: str) -> DataFrame:
    return players.agent_specialization(_t(spark, base_dir, "players_stats"),
                                        _t(spark, base_dir, "scores"))


def agent_specialization_both_sides(spark: SparkSession, base_dir: str) -> DataFrame:
    return players.agent_specialization(_t(spark, base_dir, "players_stats"),
                                        _t(spark, base_dir, "scores"), both_sides=True)


def player_clutch_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return players.player_clutch_rate(_t(spark, base_dir, "kills_stats"))


def player_clutch_rate_nulls_as_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    return players.player_clutch_rate(_t(spark, base_dir, "kills_stats"), nulls_as_zero=True)


def first_blood_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return players.first_blood_impact(_t(spark, base_dir, "players_stats"))


def damage_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    return players.damage_efficiency(_t(spark, base_dir, "players_stats"))


# Team performance

def team_clutch_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return teams.team_clutch_totals(_t(spark, base_dir, "kills_stats"))


def side_dominance(spark: SparkSession, base_dir: str) -> DataFrame:
    return teams.side_dominance(_t(spark, base_dir, "maps_scores"))


def composition_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    return teams.composition_efficiency(_t(spark, base_dir, "teams_picked_agents"))


def composition_efficiency_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    return teams.composition_efficiency(_t(spark, base_dir, "teams_picked_agents"), exact=True)


def map_control_defense(spark: SparkSession, base_dir: str) -> DataFrame:
    return teams.map_control_defense(_t(spark, base_dir, "win_loss_methods_count"))


def map_control_attack(spark: SparkSession, base_dir: str) -> DataFrame:
    return teams.map_control_attack(_t(spark, base_dir, "win_loss_methods_count"))


# Maps

def map_win_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return maps.map_win_patterns(_t(spark, base_dir, "maps_scores"))


def map_duration_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return maps.map_duration_range(_t(spark, base_dir, "maps_scores"))


def map_duration_range_parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return maps.map_duration_range_parsed(_t(spark, base_dir, "maps_scores"))


def most_played_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    return maps.most_played_maps(_t(spark, base_dir, "maps_stats"))


def overtime_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return maps.overtime_share(records.one_per_game(_t(spark, base_dir, "maps_scores")))


def win_method_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return maps.win_method_shares(_t(spark, base_dir, "win_loss_methods_count"))


def approx_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    games = one_per_key(_t(spark, base_dir, "maps_scores").select("game_id", "map", "duration"),
                        ["game_id"], prefer=[F.col("duration").isNull()])
    return maps.approx_duration_quantiles(games)


# Trends

def player_progression(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.player_progression(_t(spark, base_dir, "players_stats"))


def player_progression_stage_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.player_progression_stage_order(_t(spark, base_dir, "players_stats"))


def grand_final_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.grand_final_results(_t(spark, base_dir, "scores"))


def composition_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.composition_history(_t(spark, base_dir, "teams_picked_agents"))


# Awards

def key_player_award(spark: SparkSession, base_dir: str) -> DataFrame:
    return awards.key_player_award(_t(spark, base_dir, "rounds_kills"))


def clutch_player_award(spark: SparkSession, base_dir: str) -> DataFrame:
    return awards.clutch_player_award(_t(spark, base_dir, "rounds_kills"))


def entry_fragger_award(spark: SparkSession, base_dir: str) -> DataFrame:
    return awards.entry_fragger_award(_t(spark, base_dir, "players_stats"))


def assist_award(spark: SparkSession, base_dir: str) -> DataFrame:
    return awards.assist_award(_t(spark, base_dir, "players_stats"))


def kd_mvp_award(spark: SparkSession, base_dir: str) -> DataFrame:
    return awards.kd_mvp_award(_t(spark, base_dir, "players_stats"))


def defender_award(spark: SparkSession, base_dir: str) -> DataFrame:
    return awards.defender_award(_t(spark, base_dir, "overview"))


def attacker_award(spark: SparkSession, base_dir: str) -> DataFrame:
    return awards.attacker_award(_t(spark, base_dir, "overview"))


def damage_award(spark: SparkSession, base_dir: str) -> DataFrame:
    return awards.damage_award(_t(spark, base_dir, "overview"))


def top_agent_per_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return awards.top_agent_per_map(_t(spark, base_dir, "teams_picked_agents"))


def top_agent_per_role(spark: SparkSession, base_dir: str) -> DataFrame:
    return awards.top_agent_per_role(_t(spark, base_dir, "teams_picked_agents"))


def detail_rate_awards(spark: SparkSession, base_dir: str) -> DataFrame:
    return awards.detail_rate_awards(_t(spark, base_dir, "players_stats"))


# Records and profiles

def _series(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """One row per series; with ``columns``, only those are read (copies of a series are identical)."""
    scores = _t(spark, base_dir, "scores")
    return records.one_per_match(scores.select("match_id", *columns) if columns else scores)


def _games(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.one_per_game(_t(spark, base_dir, "maps_scores"))


def team_match_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.team_match_records(_series(spark, base_dir, "tournament", "team_a", "team_b", "match_result"))


def head_to_head_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.head_to_head_records(_series(spark, base_dir, "team_a", "team_b", "match_result"),
                                        _games(spark, base_dir))


def team_side_win_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.team_side_win_rates(_games(spark, base_dir))


def series_score_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.series_score_check(_series(spark, base_dir), _games(spark, base_dir))


def player_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.player_transfers(_t(spark, base_dir, "overview"), _t(spark, base_dir, "maps_scores"))


def tournament_rosters(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.tournament_rosters(_t(spark, base_dir, "overview"))


def agent_map_win_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.agent_map_win_rates(_t(spark, base_dir, "teams_picked_agents"))


def combat_score_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.combat_score_leaders(_t(spark, base_dir, "overview"))


def kast_headshot_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.kast_headshot_profile(_t(spark, base_dir, "overview"))


def season_player_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.season_player_totals(_t(spark, base_dir, "overview"))


def approx_distinct_players(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.approx_distinct_players(_t(spark, base_dir, "overview"))


def lineup_win_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per map, how often each five-agent line-up was played and won."""
    return lineups.lineup_win_rates(_t(spark, base_dir, "overview"), _t(spark, base_dir, "maps_scores"))


def map_veto_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which maps each team bans and picks before its series, and how often."""
    return lineups.map_veto_patterns(spark.read.parquet(table_path(base_dir, "map_vetoes")))


def winning_agent_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of two to four agents: how often they win, and more than each alone."""
    return agents.winning_agent_sets(_t(spark, base_dir, "overview"), _t(spark, base_dir, "maps_scores"))


def agent_popularity_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which an agent's share of picks changed lastingly."""
    return agents.agent_popularity_shifts(_t(spark, base_dir, "overview"), _t(spark, base_dir, "maps_scores"))


# Players map by map

def player_form_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kill-death ratio and combat score over each player's latest ten maps, after every map."""
    return form.player_form_timeline(_t(spark, base_dir, "overview"), _t(spark, base_dir, "maps_scores"))


def player_impact_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounds per map that each player is worth, allowing for teammates and opponents."""
    return impact.player_impact_ratings(_t(spark, base_dir, "overview"), _t(spark, base_dir, "maps_scores"))


def similar_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every player, the five others whose play is most alike."""
    return similar.similar_players(_t(spark, base_dir, "overview"))


def match_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sheet per series: result, maps in playing order and top players."""
    return form.match_sheets(
        _series(spark, base_dir, "tournament", "match_name", "team_a_score", "team_b_score", "match_result"),
        _t(spark, base_dir, "maps_scores"), _t(spark, base_dir, "rounds_kills"))


def player_stats_reconciliation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare reported kills and deaths with the kill events; write what disagrees to ``<out_dir>/disagreements``."""
    out_dir = out_dir or new_run_dir(spark, "player_stats_reconciliation")
    checked = cut_lineage(form.player_stats_reconciliation(_t(spark, base_dir, "overview"), _t(spark, base_dir, "rounds_kills")))
    checked.where("status <> 'agrees'").write.mode("overwrite").parquet(f"{out_dir}/disagreements")
    return checked


def award_race(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leader of four season awards at the end of every week."""
    return calendar.award_race(*[_t(spark, base_dir, t) for t in ("rounds_kills", "overview", "maps_scores")])


def schedule_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of maps that one team is recorded on at the same time."""
    return calendar.schedule_conflicts(_t(spark, base_dir, "maps_scores"))


# Kill events

def round_timelines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every round with its kills in order and the running lead to ``<out_dir>/rounds``; return that table."""
    path = f"{out_dir or new_run_dir(spark, 'round_timelines')}/rounds"
    rounds.round_timelines(_t(spark, base_dir, "rounds_kills")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def agent_matchups(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each agent fares against every other, by eliminations."""
    return rounds.agent_matchups(_t(spark, base_dir, "rounds_kills"), _t(spark, base_dir, "overview"))


def _kills(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The feed collapsed to its earliest delivery per kill_id, reading only ``columns``.

    Copies of a kill that arrive at the same time differ only in how the label
    is written, so pruning the other columns does not change which copy wins.
    """
    needed = ["kill_id", "ingested_at", "kill_type", *columns]
    raw = _t(spark, base_dir, "rounds_kills")
    return kills.earliest_deliveries(raw.select(*dict.fromkeys(needed)))


def first_bloods_from_kills(spark: SparkSession, base_dir: str) -> DataFrame:
    return kills.first_bloods_from_kills(_kills(
        spark, base_dir, "game_id", "round_number", "kill_time", "eliminator", "eliminator_team",
        "eliminated", "eliminated_team"))


def multikill_rounds_from_kills(spark: SparkSession, base_dir: str) -> DataFrame:
    return kills.multikill_rounds_from_kills(_kills(
        spark, base_dir, "game_id", "round_number", "eliminator", "eliminator_team"))


def player_duels(spark: SparkSession, base_dir: str) -> DataFrame:
    return kills.player_duels(_kills(
        spark, base_dir, "kill_time", "eliminator", "eliminator_team", "eliminated", "eliminated_team"))


def trade_kills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player and team: kills that avenged a teammate within five seconds, and deaths avenged."""
    return kills.trade_kills(_kills(
        spark, base_dir, "game_id", "round_number", "kill_time", "eliminator", "eliminator_team",
        "eliminated", "eliminated_team"))


def clutch_situations_from_kills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player, team and opponents alive: last-player situations and those won by elimination."""
    return kills.clutch_situations_from_kills(
        _kills(spark, base_dir, "game_id", "round_number", "kill_time", "eliminator", "eliminator_team",
               "eliminated", "eliminated_team"),
        _t(spark, base_dir, "overview"))


def kill_type_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return kills.kill_type_audit(_t(spark, base_dir, "rounds_kills"))


def kill_type_label_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return kills.kill_type_label_check(_kills(
        spark, base_dir, "game_id", "round_number", "eliminator", "eliminator_team"))


def late_kill_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return kills.late_kill_audit(_t(spark, base_dir, "rounds_kills"))


# Loading, cleaning and writing

def load_match_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, repeated rows and rows missing keys per season table."""
    return load_report(load_season(spark, base_dir))


def clean_kill_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean kill table (and rejected rows) and return the written table."""
    out_dir = out_dir or new_run_dir(spark, "clean_kill_feed")
    clean_path, _ = kill_table.write_clean_kill_feed(_t(spark, base_dir, "rounds_kills"), out_dir)
    return kill_table.read_kill_table(spark, clean_path)


def kill_feed_upsert(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Merge the kill feed day by day into a kill table keyed by kill_id."""
    target = target or f"{new_run_dir(spark, 'kill_feed_upsert')}/kills"
    return kill_table.upsert_kill_feed(spark, _t(spark, base_dir, "rounds_kills"), target)


def season_report_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the 27 season analyses as tables; resumes when ``out_dir`` is reused."""
    out_dir = out_dir or new_run_dir(spark, "season_report")
    return report.run_season_report(spark, load_season(spark, base_dir), out_dir)


def export_results_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the 27 season analyses as headerless CSV folders, checked by reading back."""
    out_dir = out_dir or new_run_dir(spark, "season_csv")
    return report.export_results_csv(spark, load_season(spark, base_dir), out_dir)


def sorted_season_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ten leaderboards as sorted CSV lines and return them with their numbers."""
    out_dir = out_dir or f"{new_run_dir(spark, 'sorted_report')}/lines"
    needed = {t for name in sorted_report.SORT_KEYS for t in report.SEASON_ANALYSES[name][1]}
    return sorted_report.sorted_season_report(spark, load_season(spark, base_dir, sorted(needed)), out_dir)


def _built(spark: SparkSession, base_dir: str, build, name: str, out_dir: str | None) -> DataFrame:
    """Write a summary table as ``<out_dir>/<name>.parquet`` in its declared layout and read it back.

    Every analysis that takes a season folder can read it there; columns that
    the per-map rows do not tell are null.
    """
    path = table_path(out_dir or new_run_dir(spark, "summaries"), name)
    built = build(_t(spark, base_dir, "overview"), _t(spark, base_dir, "maps_scores"))
    built.select([(F.col(f.name) if f.name in built.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                  for f in SEASON_SCHEMAS[name]]).write.mode("overwrite").parquet(path)
    return _t(spark, path.rsplit("/", 1)[0], name).select([F.col(c).cast(t).alias(c) for c, t in built.dtypes])


def build_player_stats_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the player statistics of the season, summary rows included, from the per-map rows."""
    return _built(spark, base_dir, summaries.player_stats, "players_stats", out_dir)


def build_agent_pick_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the table of picked agents, summary rows included, from the games played."""
    return _built(spark, base_dir, summaries.agent_picks, "teams_picked_agents", out_dir)


# Streams over the kill feed

def _stream_to_log(spark: SparkSession, base_dir: str, build, purpose: str, run_dir: str | None):
    run_dir = run_dir or new_run_dir(spark, purpose)
    result = build(kill_stream.read_kill_stream(spark, table_path(base_dir, "rounds_kills")))
    kill_stream.run_to_log(result, f"{run_dir}/log", f"{run_dir}/checkpoint")
    return run_dir, result.schema


def kill_stream_hourly_counts(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the feed into distinct kills per tournament, map and hour."""
    run_dir, schema = _stream_to_log(spark, base_dir, kill_stream.hourly_kill_counts,
                                     "kill_stream_hourly_counts", run_dir)
    return kill_stream.latest_rows(spark, f"{run_dir}/log", schema, ["tournament", "map", "window_start"])


def live_match_scoreboard(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the feed into running kills and deaths per game, player and team."""
    run_dir = run_dir or new_run_dir(spark, "live_match_scoreboard")
    feed = kill_stream.read_kill_stream(spark, table_path(base_dir, "rounds_kills"))
    kill_stream.run_scoreboard(feed, f"{run_dir}/log", f"{run_dir}/checkpoint")
    return kill_stream.latest_rows(spark, f"{run_dir}/log", kill_stream.SCOREBOARD, ["game_id", "player", "team"])


def kill_stream_sessions(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the feed into each player's activity sessions."""
    run_dir, schema = _stream_to_log(spark, base_dir, kill_stream.kill_sessions,
                                     "kill_stream_sessions", run_dir)
    return kill_stream.current_sessions(spark, f"{run_dir}/log", schema)


def team_strength_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of teams on the graph of series results (loser to winner)."""
    return ratings.team_strength_rank(_series(spark, base_dir, "team_a", "team_b", "match_result"))


# Models

def player_role_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players grouped into play-style clusters from per-map statistics."""
    return models.player_role_clusters(_t(spark, base_dir, "overview"))


def agent_pick_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast pick share per map and agent for the next tournament."""
    return models.agent_pick_forecast(_t(spark, base_dir, "teams_picked_agents"))


def match_outcome_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series-winner model trained on earlier series, scored on the latest ones."""
    return models.match_outcome_model(_series(spark, base_dir), _games(spark, base_dir),
                                      _t(spark, base_dir, "overview"))


def team_elo_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elo ratings replayed over the season's series in time order."""
    return ratings.team_elo_ratings(_series(spark, base_dir))


def team_elo_ratings_per_tournament(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elo ratings replayed separately within each tournament, every team starting level."""
    return ratings.team_elo_ratings(_series(spark, base_dir), by=("tournament",))
