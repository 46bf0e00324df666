"""Master data: turbine register, parent chains, sensor tag snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcraft.functions.numbers import earliest_of, latest_of
from gridcraft.functions.timefmt import SQL_TIME_FORMAT
from gridcraft.operators.graph import chain_roots

#: Register output columns and the asset column each copies.
REGISTER_COLUMNS = [
    ("gsrn", "a.PRA_GSRN"), ("turbine_short_name", "a.PRA_KORT_NAVN"),
    ("turbine_name", "a.PRA_NAVN"), ("turbine_type", "a.PRA_KATEGORI"),
    ("parent_gsrn", "p.PRA_GSRN"), ("in_service", "a.PRA_IDRIFT"),
    ("out_service", "a.PRA_AFMELDT"), ("bbr_municipal", "a.PRA_BBR_KOMMUNE"),
    ("placement", "a.PRA_PLAC_TYPE"), ("utm_x", "a.PRA_UTM_X"), ("utm_y", "a.PRA_UTM_Y"),
    ("utm_precision", "a.PRA_UTM_PRECISION"), ("capacity_kw", "a.PRA_INST_EL_KW"),
    ("model", "a.PRA_MODEL"), ("manufacturer", "a.PRA_FABRIKAT"),
    ("rotor_diameter", "a.PRA_ROTOR"), ("navhub_height", "a.PRA_NAV_HOEJDE"),
    ("fullload_amount", "a.PRA_FULDLAST_SALDO"), ("fullload_quota", "a.PRA_FULDLAST_KVOTE"),
    ("fullload_datetime", "a.PRA_FULDLAST_TIDSPUNKT"), ("actor_short_name", "b.BA_KORT_NAVN"),
    ("actor_name", "b.BA_FULDT_NAVN"),
]

REGISTER_CATEGORIES = ("P", "H", "W", "M")


def turbine_register(assets: DataFrame, links: DataFrame, actors: DataFrame) -> DataFrame:
    """Turbines and plants with parent, balance party and common validity.

    Each asset version is left-joined to its links, each link to its party, and
    the asset to its parent's versions.  Kept: categories P, H, W, M where the link
    has a TSO id or the category is M.  ``valid_from`` / ``valid_to`` are the
    latest start and earliest end of asset, link and party, null if any is null,
    as text.  Distinct rows, sorted by gsrn then valid_from descending, nulls first.

    Parties and the parent lookup are dimension-sized: Spark broadcasts them by their
    measured size, and splits the hot key of a large park when it does not.
    """
    a = assets.alias("a")
    l_ = links.alias("l")
    b = actors.alias("b")
    parents = (assets.select(F.col("ID").alias("pid"), "PRA_GSRN").distinct()).alias("p")
    joined = (a.join(l_, F.col("l.pra_c106") == F.col("a.stmp_id"), "left")
              .join(b, F.col("b.stmp_id") == F.col("l.ba_c14"), "left")
              .join(parents, F.col("p.pid") == F.col("a.PRA_TILH_ANLAEG"), "left"))
    cat = F.col("a.PRA_KATEGORI")
    kept = joined.where(cat.isin(*REGISTER_CATEGORIES)
                        & (F.col("l.tso_c189").isNotNull() | (cat == F.lit("M"))))
    starts = [F.col("a.valid_fra"), F.col("l.valid_fra"), F.col("b.valid_fra")]
    ends = [F.col("a.valid_til"), F.col("l.valid_til"), F.col("b.valid_til")]
    out = kept.select(
        *[F.col(src).alias(dst) for dst, src in REGISTER_COLUMNS],
        F.date_format(earliest_of(*ends), SQL_TIME_FORMAT).alias("valid_to"),
        F.date_format(latest_of(*starts), SQL_TIME_FORMAT).alias("valid_from"),
    ).distinct()
    return out.orderBy(F.col("gsrn").asc_nulls_first(), F.col("valid_from").desc_nulls_first())


def asset_root_parent(assets: DataFrame) -> DataFrame:
    """For every asset ID, the top of its parent chain and the number of links."""
    edges = (assets.groupBy("ID").agg(F.max("PRA_TILH_ANLAEG").alias("Parent")))
    return chain_roots(edges, "ID", "Parent")


#: Sensor tag master columns (source names) and their readable names.
TAG_MASTER_NAMES = {
    "b1T": "Station",
    "b2T": "ComponentType",
    "b3T": "ProcessArea",
    "b4T": "Component",
    "b5T": "Signal",
    "tw123T": "Description",
    "InfoPunkt": "Tag",
    "kBereichT": "Area",
    "twAKST": "TagName",
    "twDimT": "Unit",
}


def tag_master_snapshot(raw: DataFrame, run_date: date) -> DataFrame:
    """Readable tag master rows (identical rows once) stamped with the run date."""
    return (raw.dropDuplicates()
            .select(*[F.col(src).alias(dst) for src, dst in TAG_MASTER_NAMES.items()],
                    F.lit(run_date).alias("RunDate")))
