"""Models over the season: play-style clusters, pick-share forecasts, series outcomes.

Features are built with DataFrame aggregations; models are Spark ML
estimators, which train with distributed passes over the rows (no data is
collected to the driver).
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clutchspark.functions.numeric import fraction
from clutchspark.functions.text import SUMMARY_MATCH_TYPE, SUMMARY_STAGE, winner_name

STYLE_FEATURES = ["first_kills", "first_deaths", "kills", "deaths", "assists",
                  "average_combat_score", "average_damage_per_round"]


def player_style_features(overview: DataFrame, min_maps: int = 1) -> DataFrame:
    """Per player and team: maps and per-map means of the style statistics.

    Side-total rows only, each game counted once per player and team.
    """
    per_map = (overview.where(F.col("side") == "both")
               .groupBy("game_id", "player", "team")
               .agg(*[F.max(c).alias(c) for c in STYLE_FEATURES]))
    return (per_map.groupBy("player", "team")
            .agg(F.count(F.lit(1)).alias("maps"),
                 *[F.avg(c).alias(f"mean_{c}") for c in STYLE_FEATURES])
            .where(F.col("maps") >= min_maps))


def player_role_clusters(overview: DataFrame, k: int = 4, seed: int = 7, min_maps: int = 3) -> DataFrame:
    """Assign every player to one of ``k`` play styles.

    The styles are learned from players with at least ``min_maps`` maps. Per-map means are standardised, then clustered with k-means. Players with
    a missing statistic (damage is not recorded for one region) have it
    imputed with the overall mean before scaling. Output: player, team, maps,
    cluster, distance to the cluster centre and the raw means.
    """
    features = player_style_features(overview)
    means = [f"mean_{c}" for c in STYLE_FEATURES]
    # Seven overall means: a single small row brought to the driver as constants.
    overall = features.agg(*[F.avg(c).alias(c) for c in means]).first()
    filled = features.select("player", "team", "maps",
                             *[F.coalesce(F.col(c), F.lit(overall[c] or 0.0)).alias(c) for c in means])
    assembled = VectorAssembler(inputCols=means, outputCol="raw").transform(filled)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True) \
        .fit(assembled.where(F.col("maps") >= min_maps)).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(
        scaled.where(F.col("maps") >= min_maps))
    centres = model.clusterCenters()
    assigned = model.transform(scaled)
    centre_map = F.create_map(*[x for i, c in enumerate(centres)
                                for x in (F.lit(i), F.array(*[F.lit(float(v)) for v in c]))])
    diff = F.zip_with(vector_to_array("features"), centre_map[F.col("cluster")],
                      lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    return assigned.select("player", "team", "maps", F.col("cluster").cast("long").alias("cluster"),
                           distance.alias("distance"), *means)


def pick_shares(teams_picked_agents: DataFrame) -> DataFrame:
    """Per tournament, map and agent: the agent's share of all agent-maps on that map.

    Detail rows only; agents compared after trimming and lower-casing.
    """
    detail = teams_picked_agents.where(
        (F.col("stage") != SUMMARY_STAGE) & (F.col("match_type") != SUMMARY_MATCH_TYPE)
        & F.col("agent").isNotNull())
    picks = (detail.groupBy("tournament", "map", F.lower(F.trim("agent")).alias("agent"))
             .agg(F.sum("total_maps_played").alias("agent_maps")))
    totals = picks.groupBy("tournament", "map").agg(F.sum("agent_maps").alias("map_total"))
    return picks.join(totals, ["tournament", "map"]).select(
        "tournament", "map", "agent", "agent_maps", fraction("agent_maps", "map_total").alias("share"))


def forecast_from_shares(shares: DataFrame, prior_weight: float = 1.0) -> DataFrame:
    """Forecast share per map and agent: the mean over tournaments, shrunk to uniform.

    With T tournaments on a map and A agents ever picked there, the forecast
    is (sum of shares + prior_weight / A) / (T + prior_weight): an agent not
    picked in a tournament counts as share 0 there. Forecasts on a map sum to 1.
    """
    per_map = shares.groupBy("map").agg(F.countDistinct("tournament").alias("tournaments"),
                                        F.countDistinct("agent").alias("agents"))
    per_agent = shares.groupBy("map", "agent").agg(
        F.countDistinct("tournament").alias("tournaments_seen"), F.sum("share").alias("share_sum"))
    joined = per_agent.join(per_map, "map")
    forecast = ((F.col("share_sum") + F.lit(prior_weight) / F.col("agents"))
                / (F.col("tournaments") + F.lit(prior_weight)))
    return joined.select("map", "agent", "tournaments_seen",
                         (F.col("share_sum") / F.col("tournaments")).alias("mean_share"),
                         forecast.alias("forecast_share"))


def agent_pick_forecast(teams_picked_agents: DataFrame) -> DataFrame:
    """Each agent's forecast pick share per map for the next tournament."""
    return forecast_from_shares(pick_shares(teams_picked_agents))


def _team_map_rows(games: DataFrame) -> DataFrame:
    """Two rows per map played: each team with its rounds won and lost."""
    sides = F.array(
        F.struct(F.col("team_a").alias("team"), F.col("team_a_score").alias("won"),
                 F.col("team_b_score").alias("lost")),
        F.struct(F.col("team_b").alias("team"), F.col("team_b_score").alias("won"),
                 F.col("team_a_score").alias("lost")))
    return games.select("game_id", "played_at", F.inline(sides))


FORM_FIELDS = ["prior_maps", "prior_map_wins", "prior_rounds_won", "prior_rounds", "prior_acs"]


def team_form_at_series(series: DataFrame, games: DataFrame, overview: DataFrame) -> DataFrame:
    """Per series and side: the team's record over the maps it played before the series.

    "Before" means a map whose ``played_at`` is earlier than the series'. The
    as-of join is split by calendar day so that no step holds a team's whole
    history in one task:

    * maps are summed per team and day (combined inside each task first);
    * a window per team over those day rows adds up all earlier days; it sees
      one row per day the team was active, a number bounded by the calendar;
    * maps earlier on the series' own day are joined on (team, day), which
      pairs a series only with the few maps its teams played that day.

    Nothing pairs a series with every earlier map. ``form_before`` is NULL for
    a team with no earlier map.
    """
    acs = (overview.where(F.col("side") == "both").groupBy("game_id", "team")
           .agg(F.sum("average_combat_score").alias("acs_sum"),
                F.count("average_combat_score").alias("acs_n")))
    metrics = {
        "prior_maps": F.lit(1).cast("long"),
        "prior_map_wins": (F.col("won") > F.col("lost")).cast("long"),
        "prior_rounds_won": F.col("won").cast("long"),
        "prior_rounds": (F.col("won") + F.col("lost")).cast("long"),
        "acs_sum": F.coalesce("acs_sum", F.lit(0)).cast("long"),
        "acs_n": F.coalesce("acs_n", F.lit(0)).cast("long"),
    }
    maps = (_team_map_rows(games).join(acs, ["game_id", "team"], "left")
            .select("team", "played_at", F.to_date("played_at").alias("day"),
                    *[c.alias(n) for n, c in metrics.items()]))
    asks = series.select(F.inline(F.array(
        F.struct(F.col("team_a").alias("team"), F.lit("a").alias("side")),
        F.struct(F.col("team_b").alias("team"), F.lit("b").alias("side")))), "match_id", "played_at")
    asks = asks.withColumn("day", F.to_date("played_at"))

    # Totals of all days before each (team, day) a series is played on. The
    # series days enter with zero counts so that each has a row to read.
    zero = [F.lit(0).cast("long").alias(n) for n in metrics]
    daily = (maps.select("team", "day", *metrics)
             .unionByName(asks.select("team", "day", *zero))
             .groupBy("team", "day").agg(*[F.sum(n).alias(n) for n in metrics]))
    earlier_days = Window.partitionBy("team").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before_day = daily.select("team", "day", *[F.coalesce(F.sum(n).over(earlier_days), F.lit(0)).alias(n)
                                               for n in metrics])

    # Maps on the series' own day that started before it.
    same_day = (asks.alias("s").join(maps.alias("m"), ["team", "day"])
                .where(F.col("m.played_at") < F.col("s.played_at"))
                .groupBy("match_id", "side").agg(*[F.sum(f"m.{n}").alias(f"today_{n}") for n in metrics]))

    totals = (asks.join(before_day, ["team", "day"]).join(same_day, ["match_id", "side"], "left")
              .select("match_id", "side", *[(F.col(n) + F.coalesce(f"today_{n}", F.lit(0))).alias(n)
                                            for n in metrics]))
    form = F.struct("prior_maps", "prior_map_wins", "prior_rounds_won", "prior_rounds",
                    fraction("acs_sum", "acs_n").alias("prior_acs"))
    return totals.select("match_id", "side",
                         F.when(F.col("prior_maps") > 0, form).alias("form_before"))


def series_features(series: DataFrame, games: DataFrame, overview: DataFrame) -> DataFrame:
    """Per decided series: label (team A won) and A-minus-B differences of prior form."""
    w = F.trim(F.lower(winner_name("match_result")))
    labelled = series.select(
        "match_id", "played_at", "team_a", "team_b",
        F.when(F.trim(F.lower("team_a")) == w, 1.0)
        .when(F.trim(F.lower("team_b")) == w, 0.0).alias("label")).where(F.col("label").isNotNull())
    form = team_form_at_series(labelled, games, overview)
    pivot = form.groupBy("match_id").agg(
        F.max(F.when(F.col("side") == "a", F.col("form_before"))).alias("form_a"),
        F.max(F.when(F.col("side") == "b", F.col("form_before"))).alias("form_b"))
    joined = labelled.join(pivot, "match_id", "left")

    def rate(side, num, den):
        return F.coalesce(fraction(F.col(f"{side}.{num}"), F.col(f"{side}.{den}")), F.lit(0.5))

    return joined.select(
        "match_id", "played_at", "team_a", "team_b", "label",
        (rate("form_a", "prior_map_wins", "prior_maps") - rate("form_b", "prior_map_wins", "prior_maps"))
        .alias("map_win_diff"),
        (rate("form_a", "prior_rounds_won", "prior_rounds") - rate("form_b", "prior_rounds_won", "prior_rounds"))
        .alias("round_win_diff"),
        (F.coalesce(F.col("form_a.prior_acs"), F.lit(0.0)) - F.coalesce(F.col("form_b.prior_acs"), F.lit(0.0)))
        .alias("acs_diff"),
        (F.coalesce(F.col("form_a.prior_maps"), F.lit(0)) - F.coalesce(F.col("form_b.prior_maps"), F.lit(0)))
        .cast("double").alias("experience_diff"))


FEATURES = ["map_win_diff", "round_win_diff", "acs_diff", "experience_diff"]


def match_outcome_model(series: DataFrame, games: DataFrame, overview: DataFrame,
                        holdout_fraction: float = 0.2) -> DataFrame:
    """Train on earlier series, score the latest ``holdout_fraction`` of them.

    The split is by time (an approximate quantile of ``played_at``), so the
    model never sees a series later than one it is scored on. Output: held-out
    series with the probability that team A wins, the predicted and actual
    winner, and whether the prediction was right.
    """
    data = series_features(series, games, overview)
    cut = data.agg(F.percentile_approx(F.unix_micros("played_at"), 1.0 - holdout_fraction, 10000)).first()[0]
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(data)
    train = assembled.where(F.unix_micros("played_at") <= cut)
    test = assembled.where(F.unix_micros("played_at") > cut)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01).fit(train)
    scored = model.transform(test)
    p_a = vector_to_array("probability")[1]
    predicted_a = p_a >= 0.5
    return scored.select(
        "match_id", "played_at", "team_a", "team_b", p_a.alias("p_team_a_wins"),
        F.when(predicted_a, F.col("team_a")).otherwise(F.col("team_b")).alias("predicted_winner"),
        F.when(F.col("label") == 1.0, F.col("team_a")).otherwise(F.col("team_b")).alias("actual_winner"),
        (predicted_a == (F.col("label") == 1.0)).alias("correct"))
