"""Tournament analytics on Spark: leaderboards, team records, map trends and
season awards computed from the raw tables of one competitive season."""

__version__ = "0.1.0"
