"""Analyses computed from the raw kill events.

The kill feed re-delivers events, sometimes hours later and with the label
written differently. Every analysis here first collapses the feed to one row
per ``kill_id`` (the earliest delivery, label trimmed and lower-cased), using
an aggregation that combines inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clutchspark.functions.numeric import fraction, int_div
from clutchspark.functions.text import KILL_LABELS, normalised_label
from clutchspark.operators.dedupe import one_per_key

ROUND_KEYS = ["game_id", "round_number"]
MULTIKILL_LABELS = ("2k", "3k", "4k", "5k")


def earliest_deliveries(rounds_kills: DataFrame) -> DataFrame:
    """One row per kill_id: the earliest delivery, with the label normalised.

    Deliveries with the same kill_id and arrival time differ at most in how
    the label is written, so after normalising the choice is unique; any
    remaining tie goes to the smallest row, independent of partitioning.
    """
    normal = rounds_kills
    if "kill_type" in rounds_kills.columns:
        normal = rounds_kills.withColumn("kill_type", normalised_label("kill_type"))
    ingested = F.col("ingested_at")
    return one_per_key(normal, ["kill_id"], prefer=[ingested.isNull(), ingested])


def validation_failure() -> Column:
    """The first rule a raw kill row breaks, or NULL for a valid row."""
    return (F.when(F.col("kill_id").isNull(), F.lit("missing kill_id"))
            .when(F.col("game_id").isNull(), F.lit("missing game_id"))
            .when(F.col("match_id").isNull(), F.lit("missing match_id"))
            .when(F.col("kill_time").isNull(), F.lit("missing kill_time"))
            .when(F.col("round_number") < 1, F.lit("round_number below 1")))


def split_valid(rounds_kills: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with a ``reason`` column)."""
    tagged = rounds_kills.withColumn("reason", validation_failure())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def clean_kills(rounds_kills: DataFrame) -> DataFrame:
    """The clean kill table: valid rows, one per kill_id, earliest delivery."""
    valid, _ = split_valid(rounds_kills)
    return earliest_deliveries(valid)


CLEAN_KILL_FEED_SQL = """
SELECT kill_id, game_id, match_id, tournament, stage, map, round_number, eliminator,
       eliminator_team, eliminated, eliminated_team, kill_type, kill_time, ingested_at
FROM (
  SELECT * REPLACE (lower(trim(kill_type)) AS kill_type),
         row_number() OVER (PARTITION BY kill_id ORDER BY ingested_at ASC NULLS LAST,
                            lower(trim(kill_type)) ASC NULLS FIRST) AS k
  FROM rounds_kills
  WHERE kill_id IS NOT NULL AND game_id IS NOT NULL AND match_id IS NOT NULL
    AND kill_time IS NOT NULL AND NOT coalesce(round_number < 1, false))
WHERE k = 1
"""


def first_bloods_from_kills(kills: DataFrame) -> DataFrame:
    """Per player and team, rounds they opened with a kill and rounds they died first.

    ``kills`` is the collapsed feed. A round's first kill is the one with the
    smallest kill_time, ties by smallest kill_id; it is found with a ``min``
    aggregation per round, so a long round never sits in one task's memory.
    """
    first = (kills.groupBy(*ROUND_KEYS)
             .agg(F.min(F.struct("kill_time", "kill_id", "eliminator", "eliminator_team",
                                 "eliminated", "eliminated_team")).alias("f")))
    sides = F.array(
        F.struct(F.col("f.eliminator").alias("player"), F.col("f.eliminator_team").alias("team"),
                 F.lit(1).alias("fk"), F.lit(0).alias("fd")),
        F.struct(F.col("f.eliminated").alias("player"), F.col("f.eliminated_team").alias("team"),
                 F.lit(0).alias("fk"), F.lit(1).alias("fd")))
    return (first.select(F.inline(sides)).groupBy("player", "team")
            .agg(F.sum("fk").cast("long").alias("first_kills"),
                 F.sum("fd").cast("long").alias("first_deaths")))


_COLLAPSED_KILLS_SQL = """
  SELECT * EXCLUDE (k) REPLACE (lower(trim(kill_type)) AS kill_type) FROM (
    SELECT *, row_number() OVER (PARTITION BY kill_id ORDER BY ingested_at ASC NULLS LAST,
                                 lower(trim(kill_type)) ASC NULLS FIRST) AS k
    FROM rounds_kills) WHERE k = 1"""

FIRST_BLOODS_FROM_KILLS_SQL = f"""
WITH k AS ({_COLLAPSED_KILLS_SQL}),
f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, round_number
                                 ORDER BY kill_time, kill_id) AS r FROM k) WHERE r = 1),
e AS (
  SELECT eliminator AS player, eliminator_team AS team, 1 AS fk, 0 AS fd FROM f
  UNION ALL
  SELECT eliminated, eliminated_team, 0, 1 FROM f)
SELECT player, team, CAST(sum(fk) AS BIGINT) AS first_kills, CAST(sum(fd) AS BIGINT) AS first_deaths
FROM e GROUP BY player, team
"""


def multikill_rounds_from_kills(kills: DataFrame) -> DataFrame:
    """Per player and team, rounds with exactly 2, 3, 4 and 5 or more kills.

    Counted from the collapsed events, not from the feed's labels.
    """
    per_round = (kills.groupBy(*ROUND_KEYS, "eliminator", "eliminator_team")
                 .agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") >= 2))
    n = F.col("n")
    return (per_round.groupBy(F.col("eliminator").alias("player"), F.col("eliminator_team").alias("team"))
            .agg(F.count_if(n == 2).alias("rounds_2k"), F.count_if(n == 3).alias("rounds_3k"),
                 F.count_if(n == 4).alias("rounds_4k"), F.count_if(n >= 5).alias("rounds_5k")))


MULTIKILL_ROUNDS_FROM_KILLS_SQL = f"""
WITH k AS ({_COLLAPSED_KILLS_SQL}),
r AS (SELECT eliminator, eliminator_team, count(*) AS n FROM k
      GROUP BY game_id, round_number, eliminator, eliminator_team HAVING count(*) >= 2)
SELECT eliminator AS player, eliminator_team AS team,
       count(*) FILTER (WHERE n = 2) AS rounds_2k, count(*) FILTER (WHERE n = 3) AS rounds_3k,
       count(*) FILTER (WHERE n = 4) AS rounds_4k, count(*) FILTER (WHERE n >= 5) AS rounds_5k
FROM r GROUP BY eliminator, eliminator_team
"""


def player_duels(kills: DataFrame) -> DataFrame:
    """Per ordered killer and victim pair: kills, first and last time."""
    return (kills.groupBy("eliminator", "eliminator_team", "eliminated", "eliminated_team")
            .agg(F.count(F.lit(1)).alias("kills"), F.min("kill_time").alias("first_at"),
                 F.max("kill_time").alias("last_at")))


PLAYER_DUELS_SQL = f"""
WITH k AS ({_COLLAPSED_KILLS_SQL})
SELECT eliminator, eliminator_team, eliminated, eliminated_team, count(*) AS kills,
       min(kill_time) AS first_at, max(kill_time) AS last_at
FROM k GROUP BY eliminator, eliminator_team, eliminated, eliminated_team
"""


def trade_kills(kills: DataFrame, window_seconds: int = 5) -> DataFrame:
    """Per player and team: kills, deaths, trade kills and traded deaths.

    A kill trades a teammate's death when, in the same round, it eliminates
    the player who made that death, from the victim's team, at most
    ``window_seconds`` later (simultaneous kills count). ``trade_kills``
    counts a player's kills that traded at least one death; ``traded_deaths``
    counts deaths a teammate traded. ``kills`` is the collapsed feed.

    A round's few kills are gathered into one row and compared inside that row,
    so the feed is shuffled once for the whole analysis. Kills without a
    kill_id are left out; those without a game or round trade nothing.
    """
    kills = kills.where(F.col("kill_id").isNotNull())
    no_round = F.when(F.col("game_id").isNull() | F.col("round_number").isNull(), F.col("kill_id"))
    kill = F.struct("kill_id", F.unix_micros("kill_time").alias("at"), "eliminator", "eliminator_team",
                    "eliminated", "eliminated_team")
    rounds = kills.groupBy(*ROUND_KEYS, no_round.alias("no_round")).agg(F.collect_list(kill).alias("every"))

    def trades(answer: Column, death: Column) -> Column:
        return ((answer["eliminated"] == death["eliminator"]) & (answer["eliminated_team"] == death["eliminator_team"])
                & (answer["eliminator_team"] == death["eliminated_team"]) & (answer["kill_id"] != death["kill_id"])
                & (answer["at"] - death["at"]).between(0, window_seconds * 1_000_000))

    def roles(k: Column) -> Column:
        """The kill as its killer's and as its victim's."""
        traded = F.exists("every", lambda death: trades(k, death))
        avenged = F.exists("every", lambda answer: trades(answer, k))
        none = F.lit(0)
        return F.array(*[
            F.struct(k[who].alias("player"), k[f"{who}_team"].alias("team"),
                     *[c.alias(n) for n, c in zip(["kills", "deaths", "trade_kills", "traded_deaths"], counts)])
            for who, counts in (("eliminator", [F.lit(1), none, F.when(traded, 1).otherwise(0), none]),
                                ("eliminated", [none, F.lit(1), none, F.when(avenged, 1).otherwise(0)]))])

    totals = rounds.select(F.inline(F.flatten(F.transform("every", roles)))).groupBy("player", "team").agg(
        *[F.sum(c).cast("long").alias(c) for c in ["kills", "deaths", "trade_kills", "traded_deaths"]])
    return totals.select("player", "team", "kills", "deaths", "trade_kills", "traded_deaths",
                         fraction("trade_kills", "kills").alias("trade_kill_share"),
                         fraction("traded_deaths", "deaths").alias("traded_death_share"))


TRADE_KILLS_SQL = f"""
WITH k AS (SELECT * FROM ({_COLLAPSED_KILLS_SQL}) WHERE kill_id IS NOT NULL),
p AS (
  SELECT t.kill_id AS t_id, t.eliminator AS t_player, t.eliminator_team AS t_team,
         d.kill_id AS d_id, d.eliminated AS d_player, d.eliminated_team AS d_team
  FROM k d JOIN k t
    ON d.game_id = t.game_id AND d.round_number = t.round_number
   AND t.eliminated = d.eliminator AND t.eliminated_team = d.eliminator_team
   AND t.eliminator_team = d.eliminated_team AND t.kill_id <> d.kill_id
   AND epoch_us(t.kill_time) - epoch_us(d.kill_time) BETWEEN 0 AND 5000000),
e AS (
  SELECT eliminator AS player, eliminator_team AS team, 1 AS kills, 0 AS deaths, 0 AS tk, 0 AS td FROM k
  UNION ALL SELECT eliminated, eliminated_team, 0, 1, 0, 0 FROM k
  UNION ALL SELECT t_player, t_team, 0, 0, 1, 0 FROM (SELECT DISTINCT t_id, t_player, t_team FROM p)
  UNION ALL SELECT d_player, d_team, 0, 0, 0, 1 FROM (SELECT DISTINCT d_id, d_player, d_team FROM p))
SELECT player, team, CAST(sum(kills) AS BIGINT) AS kills, CAST(sum(deaths) AS BIGINT) AS deaths,
       CAST(sum(tk) AS BIGINT) AS trade_kills, CAST(sum(td) AS BIGINT) AS traded_deaths,
       CASE WHEN sum(kills) > 0 THEN sum(tk) / sum(kills) END AS trade_kill_share,
       CASE WHEN sum(deaths) > 0 THEN sum(td) / sum(deaths) END AS traded_death_share
FROM e GROUP BY player, team
"""


def _fielded(kills: DataFrame, rosters: DataFrame, team_size: int) -> DataFrame:
    """game_id, team, its players, and for maps with a substitute each one's first and last round.

    Who of a larger roster was on the field shows in the kill feed: a player
    takes part from the first to the last round in which they kill or die.
    """
    roster = rosters.groupBy("game_id", "team").agg(F.collect_set(F.struct("player")).alias("players"))
    larger = (roster.where(F.size("players") > team_size)
              .select("game_id", "team", F.explode("players.player").alias("player")))
    seen = kills.select("game_id", "round_number", F.explode(F.array(
        F.struct(F.col("eliminator_team").alias("team"), F.col("eliminator").alias("player")),
        F.struct(F.col("eliminated_team").alias("team"), F.col("eliminated").alias("player")))).alias("who"))
    spans = (seen.select("game_id", "round_number", "who.*").join(larger, ["game_id", "team", "player"], "left_semi")
             .groupBy("game_id", "team", "player")
             .agg(F.min("round_number").alias("first"), F.max("round_number").alias("last"))
             .groupBy("game_id", "team").agg(F.collect_list(F.struct("player", "first", "last")).alias("spans")))
    return roster.join(spans, ["game_id", "team"], "left")


def clutch_situations_from_kills(kills: DataFrame, rosters: DataFrame, team_size: int = 5) -> DataFrame:
    """Per player, team and opponents alive: 1vX situations entered and won by elimination.

    A team is down to one player at the death of its next-to-last player
    (the ``team_size - 1``-th distinct player to die in the round, deaths in
    (kill_time, kill_id) order). The clutch player is the one member of the
    team's roster for that map (``rosters``: game_id, team, player) not yet
    dead; rounds where the roster leaves more or fewer than one are skipped.
    Where a roster holds a substitute, only players on the field in that round
    count; a round is skipped if they are not ``team_size``.
    ``opponents_alive`` is ``team_size`` minus the other team's players dead
    by then; situations with none alive are skipped. A situation is won by
    elimination when every opponent dies in the round and the clutch player,
    if they die, dies after the last of them. Rounds won on the spike are not
    visible in the kill feed, so they count as situations only.

    A round's few deaths are gathered into one row, and all but the roster is
    worked out inside that row.
    """
    death = F.struct(F.struct("kill_time", "kill_id").alias("at"), F.col("eliminated_team").alias("team"),
                     F.col("eliminated").alias("player"))
    rounds = (kills.where("game_id is not null and round_number is not null").groupBy("game_id", "round_number")
              .agg(F.sort_array(F.collect_list(death)).alias("every")))

    def first_of_player(d: Column, i: Column) -> Column:
        return ~F.exists(F.slice("every", F.lit(1), i),
                         lambda e: e["team"].eqNullSafe(d["team"]) & e["player"].eqNullSafe(d["player"]))

    sides = (rounds.select("game_id", "round_number", F.filter("every", first_of_player).alias("deaths"))
             .withColumn("team", F.explode(F.array_distinct("deaths.team")))
             .select("game_id", "round_number", "team",
                     F.filter("deaths", lambda d: d["team"] == F.col("team")).alias("own"),
                     F.filter("deaths", lambda d: d["team"] != F.col("team")).alias("others"))
             .where(F.size("own") >= team_size - 1))

    fielded = F.when(F.col("spans").isNull(), F.col("players.player")).otherwise(F.transform(
        F.filter("spans", lambda s: F.col("round_number").between(s["first"], s["last"])), lambda s: s["player"]))
    fallen = F.slice("own.player", 1, team_size - 1)
    alone = (sides.join(_fielded(kills, rosters, team_size), ["game_id", "team"])
             .withColumn("fielded", fielded)
             .where(F.col("spans").isNull() | (F.size("fielded") == team_size))
             .withColumn("left", F.filter("fielded", lambda p: p.isNull() | ~F.array_contains(
                 F.filter(fallen, lambda f: f.isNotNull()), p)))
             .where(F.size("left") == 1).withColumn("player", F.col("left")[0]))

    moment = F.col("own")[team_size - 2]["at"]
    own_death = F.filter("own", lambda d: d["player"] == F.col("player"))
    last_opponent = F.array_max("others.at")
    won = (F.size("others") >= team_size) & ((F.size(own_death) == 0) | (F.get(own_death, F.lit(0))["at"] > last_opponent))
    return (alone.select("player", "team", (F.lit(team_size) - F.size(
                F.filter("others", lambda d: d["at"] <= moment))).cast("long").alias("opponents_alive"), won.alias("won"))
            .where("opponents_alive >= 1").groupBy("player", "team", "opponents_alive")
            .agg(F.count(F.lit(1)).alias("situations"), F.count_if("won").alias("won_by_elimination")))


CLUTCH_SITUATIONS_FROM_KILLS_SQL = f"""
WITH k AS ({_COLLAPSED_KILLS_SQL}),
d AS (
  SELECT game_id, round_number, team, player, kill_time, kill_id,
         row_number() OVER (PARTITION BY game_id, round_number, team ORDER BY kill_time, kill_id) AS n
  FROM (
    SELECT game_id, round_number, eliminated_team AS team, eliminated AS player, kill_time, kill_id,
           row_number() OVER (PARTITION BY game_id, round_number, eliminated_team, eliminated
                              ORDER BY kill_time, kill_id) AS r
    FROM k) WHERE r = 1),
m AS (SELECT * FROM d WHERE n = 4),
opp AS (
  SELECT m.game_id, m.round_number, m.team,
         count(*) FILTER (WHERE x.kill_time < m.kill_time
                          OR (x.kill_time = m.kill_time AND x.kill_id <= m.kill_id)) AS dead_by_then,
         count(*) AS dead_in_round,
         max({{'t': x.kill_time, 'i': x.kill_id}}) AS last_death
  FROM m JOIN d x ON x.game_id = m.game_id AND x.round_number = m.round_number AND x.team <> m.team
  GROUP BY m.game_id, m.round_number, m.team),
ro AS (SELECT DISTINCT game_id, team, player FROM overview),
seen AS (
  SELECT game_id, team, player, min(round_number) AS first_round, max(round_number) AS last_round
  FROM (SELECT game_id, round_number, eliminator_team AS team, eliminator AS player FROM k
        UNION ALL SELECT game_id, round_number, eliminated_team, eliminated FROM k)
  GROUP BY game_id, team, player),
members AS (SELECT game_id, team, count(*) AS members FROM ro GROUP BY game_id, team),
fielded AS (
  SELECT m.game_id, m.round_number, m.team, ro.player, members,
         count(*) OVER (PARTITION BY m.game_id, m.round_number, m.team) AS on_field
  FROM m JOIN ro ON ro.game_id = m.game_id AND ro.team = m.team
  JOIN members c ON c.game_id = m.game_id AND c.team = m.team
  LEFT JOIN seen ON seen.game_id = ro.game_id AND seen.team = ro.team AND seen.player = ro.player
  WHERE members <= 5 OR m.round_number BETWEEN first_round AND last_round),
alone AS (
  SELECT f.game_id, f.round_number, f.team, min(f.player) AS player
  FROM fielded f
  WHERE (members <= 5 OR on_field = 5)
    AND NOT EXISTS (SELECT 1 FROM d WHERE d.game_id = f.game_id AND d.round_number = f.round_number
                    AND d.team = f.team AND d.player = f.player AND d.n <= 4)
  GROUP BY f.game_id, f.round_number, f.team HAVING count(*) = 1),
s AS (
  SELECT a.player, a.team, 5 - coalesce(o.dead_by_then, 0) AS opponents_alive,
         coalesce(o.dead_in_round, 0) >= 5
           AND (own.kill_id IS NULL
                OR {{'t': own.kill_time, 'i': own.kill_id}} > o.last_death) AS won
  FROM alone a
  LEFT JOIN opp o ON o.game_id = a.game_id AND o.round_number = a.round_number AND o.team = a.team
  LEFT JOIN d own ON own.game_id = a.game_id AND own.round_number = a.round_number
                 AND own.team = a.team AND own.player = a.player)
SELECT player, team, CAST(opponents_alive AS BIGINT) AS opponents_alive, count(*) AS situations,
       count(*) FILTER (WHERE won) AS won_by_elimination
FROM s WHERE opponents_alive >= 1 GROUP BY player, team, opponents_alive
"""


def kill_type_audit(rounds_kills: DataFrame) -> DataFrame:
    """Each raw kill label with its normalised form, row count and whether it is clean."""
    normal = normalised_label("raw_kill_type")
    clean = (F.col("raw_kill_type") == normal) & normal.isin(*KILL_LABELS)
    return (rounds_kills.groupBy(F.col("kill_type").alias("raw_kill_type"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_kill_type", normal.alias("normalised"), "rows",
                    F.coalesce(clean, F.lit(False)).alias("is_clean")))


KILL_TYPE_AUDIT_SQL = f"""
SELECT kill_type AS raw_kill_type, lower(trim(kill_type)) AS normalised, count(*) AS rows,
       coalesce(kill_type = lower(trim(kill_type))
                AND lower(trim(kill_type)) IN ({", ".join(f"'{x}'" for x in KILL_LABELS)}), false) AS is_clean
FROM rounds_kills GROUP BY kill_type
"""


def kill_type_label_check(kills: DataFrame) -> DataFrame:
    """Labelled multi-kill rounds whose label disagrees with the kills made.

    Per round and killer with a 2k-5k label on any kill: ``labelled`` is the
    largest such label's number and ``counted`` the kills made. A round is
    listed when they differ or when its kills carry different labels (an
    unlabelled kill next to a labelled one counts as different).
    """
    label_number = F.when(F.col("kill_type").isin(*MULTIKILL_LABELS),
                          F.left(F.col("kill_type"), F.lit(1)).cast("long"))
    per_round = (kills.groupBy(*ROUND_KEYS, F.col("eliminator").alias("player"),
                               F.col("eliminator_team").alias("team"))
                 .agg(F.max(label_number).alias("labelled"),
                      F.count(F.lit(1)).alias("counted"),
                      F.count("kill_type").alias("with_label"),
                      F.min("kill_type").alias("lowest_label"),
                      F.max("kill_type").alias("highest_label")))
    # Two different labels exist exactly when the smallest and largest differ;
    # unlike a distinct count this needs no second aggregation.
    mixed = (F.coalesce(F.col("lowest_label") != F.col("highest_label"), F.lit(False))
             | (F.col("with_label") < F.col("counted")))
    return (per_round.where(F.col("labelled").isNotNull()
                            & ((F.col("labelled") != F.col("counted")) | mixed))
            .select(*ROUND_KEYS, "player", "team", "labelled", "counted"))


KILL_TYPE_LABEL_CHECK_SQL = f"""
WITH k AS ({_COLLAPSED_KILLS_SQL}),
r AS (
  SELECT game_id, round_number, eliminator AS player, eliminator_team AS team,
         max(CASE WHEN kill_type IN ('2k', '3k', '4k', '5k') THEN CAST(left(kill_type, 1) AS BIGINT) END)
           AS labelled,
         count(*) AS counted, count(kill_type) AS with_label, count(DISTINCT kill_type) AS labels
  FROM k GROUP BY game_id, round_number, eliminator, eliminator_team)
SELECT game_id, round_number, player, team, labelled, counted FROM r
WHERE labelled IS NOT NULL AND (labelled <> counted OR labels > 1 OR with_label < counted)
"""


def late_kill_audit(rounds_kills: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per tournament: kills, kills arriving over an hour late, their share, worst delay.

    Each kill counts once, at its earliest arrival. Delays are computed in
    microseconds and reported in whole seconds, truncated.
    """
    timed = rounds_kills.where(F.col("kill_id").isNotNull() & F.col("kill_time").isNotNull()
                               & F.col("ingested_at").isNotNull())
    kills = earliest_deliveries(timed.select("kill_id", "tournament", "kill_time", "ingested_at"))
    delay = F.unix_micros("ingested_at") - F.unix_micros("kill_time")
    per_tournament = (kills.groupBy("tournament")
                      .agg(F.count(F.lit(1)).alias("total_kills"),
                           F.count_if(delay > late_after_seconds * 1_000_000).alias("late_kills"),
                           F.max(delay).alias("max_delay")))
    return per_tournament.select(
        "tournament", "total_kills", "late_kills",
        fraction("late_kills", "total_kills").alias("late_share"),
        int_div("max_delay", F.lit(1_000_000)).alias("max_delay_seconds"))


LATE_KILL_AUDIT_SQL = """
WITH k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY kill_id ORDER BY ingested_at) AS r
    FROM rounds_kills
    WHERE kill_id IS NOT NULL AND kill_time IS NOT NULL AND ingested_at IS NOT NULL) WHERE r = 1),
d AS (SELECT tournament, epoch_us(ingested_at) - epoch_us(kill_time) AS delay FROM k)
SELECT tournament, count(*) AS total_kills,
       count(*) FILTER (WHERE delay > 3600000000) AS late_kills,
       CAST(count(*) FILTER (WHERE delay > 3600000000) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS late_share,
       CAST(max(delay) // 1000000 AS BIGINT) AS max_delay_seconds
FROM d GROUP BY tournament
"""
