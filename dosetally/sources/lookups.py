"""Small static lookup tables defined in code."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Italy's regions and autonomous provinces by zone, spelt as in the national dose files.
ITALIAN_ZONES = {
    "Nord": (
        "Emilia-Romagna",
        "Friuli-Venezia Giulia",
        "Liguria",
        "Lombardia",
        "Piemonte",
        "Provincia Autonoma Bolzano / Bozen",
        "Provincia Autonoma Trento",
        "Valle d'Aosta / Vallée d'Aoste",
        "Veneto",
    ),
    "Centro": ("Lazio", "Marche", "Toscana", "Umbria"),
    "Sud": (
        "Abruzzo",
        "Basilicata",
        "Calabria",
        "Campania",
        "Molise",
        "Puglia",
        "Sardegna",
        "Sicilia",
    ),
}

# Source age groups by age band. Some data providers use "80+" for the two oldest groups.
AGE_BANDS = {
    "under 40": ("12-19", "20-29", "30-39"),
    "40 to 59": ("40-49", "50-59"),
    "60 to 79": ("60-69", "70-79"),
    "80 and over": ("80-89", "80+", "90+"),
}


def build_lookup_table(
    spark: SparkSession,
    keys_by_label: Mapping[str, Sequence[str]],
    key_col: str,
    label_col: str,
) -> DataFrame:
    """Convert ``{label: keys}`` to a two-column DataFrame that the optimizer knows is small."""
    label_by_key = {key: label for label, keys in keys_by_label.items() for key in keys}
    if len(label_by_key) < sum(len(keys) for keys in keys_by_label.values()):
        raise ValueError(
            f"a {key_col} is listed twice, so joining on it would repeat rows"
        )
    lookup_map = F.map_from_arrays(
        F.lit(list(label_by_key)), F.lit(list(label_by_key.values()))
    )
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.explode(lookup_map.cast("map<string,string>")).alias(key_col, label_col)
    )


def build_italian_zones(spark: SparkSession) -> DataFrame:
    """Build Italy's ``region_name`` to ``zone_name`` lookup, the coverage report's default."""
    return build_lookup_table(spark, ITALIAN_ZONES, "region_name", "zone_name")
