"""fixturelake: a Spark-native warehouse for football league feeds.

It lands provider responses (teams, matches, league tables), keeps a
change-tracked raw layer, models it as a star schema, derives the league
table as it stood after every matchday, checks data quality and publishes
the marts as Parquet.  Every step is a DataFrame transformation planned by
Catalyst; no Python UDF runs in the hot path.
"""

SEASON_KEY = ("competition_code", "season_id")
