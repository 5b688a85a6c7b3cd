"""Built-in league list and team alias mapping for the big five European leagues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.sources import schemas

# Per-league mapping from the statistics provider's team names to the match provider's. Teams with
# the same name in both need no entry.
ALIASES = {
    "ENG-Premier League": {
        "Ipswich Town": "Ipswich",
        "Leeds United": "Leeds",
        "Leicester City": "Leicester",
        "Luton Town": "Luton",
        "Manchester Utd": "Manchester United",
        "Newcastle Utd": "Newcastle United",
        "Nott'ham Forest": "Nottingham Forest",
        "Sheffield Utd": "Sheffield United",
        "West Brom": "West Bromwich Albion",
        "Wolves": "Wolverhampton Wanderers",
    },
    "ESP-La Liga": {
        "Alavés": "Alaves",
        "Almería": "Almeria",
        "Atlético Madrid": "Atletico Madrid",
        "Betis": "Real Betis",
        "Cádiz": "Cadiz",
        "Huesca": "SD Huesca",
        "Leganés": "Leganes",
        "Valladolid": "Real Valladolid",
    },
    "ITA-Serie A": {
        "Hellas Verona": "Verona",
        "Milan": "AC Milan",
        "Parma": "Parma Calcio 1913",
    },
    "GER-Bundesliga": {
        "Arminia": "Arminia Bielefeld",
        "Darmstadt 98": "Darmstadt",
        "Dortmund": "Borussia Dortmund",
        "Eint Frankfurt": "Eintracht Frankfurt",
        "Gladbach": "Borussia M.Gladbach",
        "Heidenheim": "FC Heidenheim",
        "Hertha BSC": "Hertha Berlin",
        "Köln": "FC Cologne",
        "Leverkusen": "Bayer Leverkusen",
        "RB Leipzig": "RasenBallsport Leipzig",
        "Stuttgart": "VfB Stuttgart",
    },
    "FRA-Ligue 1": {
        "Nîmes": "Nimes",
        "Paris S-G": "Paris Saint Germain",
        "Saint-Étienne": "Saint-Etienne",
    },
}


def leagues(spark: SparkSession) -> DataFrame:
    """Return the five leagues as a ``leagues`` table."""
    return spark.createDataFrame(
        [(league,) for league in ALIASES], schemas.TABLE_SCHEMAS["leagues"]
    )


def team_aliases(spark: SparkSession) -> DataFrame:
    """Return the alias mapping as a ``team_aliases`` table."""
    rows = [
        (league, *pair)
        for league, aliases in ALIASES.items()
        for pair in aliases.items()
    ]
    return spark.createDataFrame(rows, schemas.TABLE_SCHEMAS["team_aliases"])
