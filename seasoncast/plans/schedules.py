"""Team schedules derived from the pitch log, and the league schedule stacked from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasoncast.operators.setops import union_tables
from seasoncast.session import cut_lineage
from seasoncast.sources.tables import scan_event_range


def team_schedule(games: DataFrame, side: str, other: str) -> DataFrame:
    """The games of every team on one ``side``: (team, game_pk, game_date, opponent, home)."""
    return games.where(F.col(side).isNotNull()).select(
        F.col(side).alias("team"), "game_pk", "game_date", F.col(other).alias("opponent"),
        F.lit(side == "home_team").alias("home"))


def league_schedule(pitches: DataFrame, season: int) -> DataFrame:
    """Home and away schedules of a calendar year stacked by column name, duplicates kept: every
    game appears once per participating team."""
    games = cut_lineage(scan_event_range(pitches, f"{season}-01-01", f"{season}-12-31")
                        .select("game_pk", "game_date", "home_team", "away_team").distinct())
    return union_tables([team_schedule(games, "home_team", "away_team"),
                         team_schedule(games, "away_team", "home_team")])
