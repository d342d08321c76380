"""The airport table: uploaded files, directory rows, city and country updates, traveller lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.functions.text import city_key, clean_code, is_blank, strip
from runway.operators.greedy import greedy_unique
from runway.operators.rules import failed_rules, split_by_reasons
from runway.plans.defaults import CITY_RANK, OTHER_CITY_RANK
from runway.sources.airport_files import normalize_airport_directory, read_airport_files
from runway.sources.tables import Tables
from runway.sources.upload_files import read_upload_files, refused_files

AIRPORT_COLUMNS = ["icao_code", "iata_code", "name", "city", "country_code", "latitude_deg", "longitude_deg",
                   "created_at"]


def validation_errors(rows: DataFrame) -> DataFrame:
    """Adds ``errors``: every failed check of an uploaded airport row, in a fixed order."""
    lat, lon = F.col("latitude_deg"), F.col("longitude_deg")
    rules = [
        ("Name is required", is_blank(F.col("name"))),
        ("ICAO code is required", is_blank(F.col("icao_code"))),
        ("IATA code is required", is_blank(F.col("iata_code"))),
        ("Latitude is required", lat.isNull()),
        ("Latitude must be between -90 and 90", lat.isNotNull() & ((lat < -90) | (lat > 90))),
        ("Longitude is required", lon.isNull()),
        ("Longitude must be between -180 and 180", lon.isNotNull() & ((lon < -180) | (lon > 180))),
    ]
    return rows.withColumn("errors", failed_rules(rules))


def airport_candidates(uploads: DataFrame, airports: DataFrame, default_country: str) -> DataFrame:
    """Uploaded airport-file rows with every reason they cannot be inserted (before order conflicts)."""
    rows = validation_errors(read_airport_files(uploads).where(F.col("file_kind") == "airport"))
    icao, iata = clean_code(F.col("icao_code")), clean_code(F.col("iata_code"))
    rows = rows.withColumn("icao_u", icao).withColumn("iata_u", iata)
    known_icao = airports.select(F.col("icao_code").alias("__ki")).distinct().withColumn("__ki_hit", F.lit(True))
    known_iata = airports.select(F.col("iata_code").alias("__kt")).distinct().withColumn("__kt_hit", F.lit(True))
    rows = (rows.join(known_icao, rows["icao_u"] == known_icao["__ki"], "left")
            .join(known_iata, F.col("iata_u") == known_iata["__kt"], "left"))
    extra = failed_rules([
        ("ICAO code must be 4 characters", F.col("icao_u").isNotNull() & (F.length("icao_u") != 4)),
        ("IATA code must be 3 characters", F.col("iata_u").isNotNull() & (F.length("iata_u") != 3)),
        ("ICAO code already exists", F.col("__ki_hit").isNotNull()),
        ("IATA code already exists", F.col("__kt_hit").isNotNull()),
    ])
    country = F.when(is_blank(F.col("country_code")), F.lit(default_country)).otherwise(strip(F.col("country_code")))
    return rows.select("file_name", "row_num", "icao_u", "iata_u", "name", "latitude_deg", "longitude_deg",
                       country.alias("country"), F.concat(F.col("errors"), extra).alias("reasons"))


def load_airport_rows(uploads: DataFrame, airports: DataFrame, default_country: str = "NG"
                      ) -> tuple[DataFrame, DataFrame]:
    """(next airport table, rejected upload rows with all their reasons).

    Valid rows are accepted in file order unless a code was taken by an
    earlier accepted row (exact greedy order, computed in rounds).
    """
    checked = airport_candidates(uploads, airports, default_country)
    clean, rejected = split_by_reasons(checked)
    accepted, clashed = greedy_unique(clean.drop("reasons"), ["file_name", "row_num"], "icao_u", "iata_u",
                                      "ICAO code already taken by an earlier row",
                                      "IATA code already taken by an earlier row")
    new_rows = accepted.select(
        F.col("icao_u").alias("icao_code"), F.col("iata_u").alias("iata_code"), F.col("name"),
        F.lit(None).cast("string").alias("city"), F.col("country").alias("country_code"),
        "latitude_deg", "longitude_deg", F.lit(None).cast("timestamp").alias("created_at"))
    table = airports.select(*AIRPORT_COLUMNS).unionByName(new_rows)
    rejects = rejected.unionByName(clashed.withColumn("reasons", F.array().cast("array<string>")).select(*rejected.columns))
    return table, with_taken_codes(rejects, accepted)


def with_taken_codes(rejects: DataFrame, accepted: DataFrame) -> DataFrame:
    """Adds the reasons that an earlier accepted row has taken a rejected row's codes, whatever else is wrong with it."""
    columns = rejects.columns
    own = F.struct("file_name", "row_num")
    for code, reason in (("icao_u", "ICAO code already taken by an earlier row"),
                         ("iata_u", "IATA code already taken by an earlier row")):
        taken = accepted.select(F.col(code), own.alias("__taken"))
        rejects = (rejects.join(taken, code, "left")
                   .withColumn("reasons", F.when(F.col("__taken") < own, F.array_append("reasons", F.lit(reason)))
                               .otherwise(F.col("reasons"))).select(*columns))
    return rejects


def with_uploaded_cities(airports: DataFrame, uploads: DataFrame) -> DataFrame:
    """City from city files by ICAO: the last matching row in file order wins; unknown codes change nothing."""
    rows = (uploads.where((F.col("file_kind") == "city") & ~is_blank(F.col("city_served")))
            .select(clean_code(F.col("icao_code")).alias("__icao"), strip(F.col("city_served")).alias("__city"),
                    F.struct("file_name", "row_num").alias("__ord")))
    latest = rows.groupBy("__icao").agg(F.max_by("__city", "__ord").alias("__city"))
    joined = airports.join(latest, airports["icao_code"] == latest["__icao"], "left")
    return joined.select(*[F.coalesce(F.col("__city"), F.col("city")).alias("city") if c == "city" else F.col(c)
                           for c in AIRPORT_COLUMNS])


def import_upload_files(airports: DataFrame, folder: str, default_country: str = "NG", output: str | None = None,
                        rejects: str | None = None) -> DataFrame:
    """The airport table after the uploaded files of a folder: new airports first, then the cities they serve.

    With ``rejects``, refused records are written with their file name and all reasons, and
    files of other formats by name. ``output`` takes the table, which must be a new location.
    """
    spark = airports.sparkSession
    uploads = read_upload_files(spark, folder)
    table, rejected = load_airport_rows(uploads, airports, default_country)
    table = with_uploaded_cities(table, uploads)
    if rejects:
        rejected.write.mode("overwrite").parquet(f"{rejects}/records")
        refused_files(spark, folder).write.mode("overwrite").parquet(f"{rejects}/files")
    if output:
        table.write.parquet(output)
        return spark.read.parquet(output)
    return table


def with_directory_countries(airports: DataFrame, uploads: DataFrame) -> DataFrame:
    """Country by IATA from the first directory row in file order; ``resolved`` tells whether one was found."""
    rows = (uploads.where((F.col("file_kind") == "directory") & ~is_blank(F.col("country_code")))
            .select(clean_code(F.col("iata_code")).alias("__iata"), clean_code(F.col("country_code")).alias("__cc"),
                    F.struct("file_name", "row_num").alias("__ord")))
    first = rows.groupBy("__iata").agg(F.min_by("__cc", "__ord").alias("__cc"))
    joined = airports.join(first, airports["iata_code"] == first["__iata"], "left")
    cols = [F.coalesce(F.col("__cc"), F.col("country_code")).alias("country_code") if c == "country_code"
            else F.col(c) for c in AIRPORT_COLUMNS]
    return joined.select(*cols, F.col("__cc").isNotNull().alias("resolved"))


def airports_of_country(airports: DataFrame, country: str = "NG") -> DataFrame:
    """Airports of one country ranked by city (without case or padding, NULL last), then ICAO.

    The ranking window spans one country's airports, a dimension-sized set.
    """
    order = Window.orderBy(city_key(F.col("city")).asc_nulls_last(), F.col("icao_code"))
    return (airports.where(F.col("country_code") == country)
            .select(*AIRPORT_COLUMNS, F.row_number().over(order).cast("int").alias("pos")))


def city_rank_table(spark: SparkSession, ranked=CITY_RANK) -> DataFrame:
    """The fixed popularity list as (city key, rank); 13 rows."""
    return spark.createDataFrame([(c.lower(), i + 1) for i, c in enumerate(ranked)], "rank_key string, city_rank int")


def ranked_cities_from(airports: DataFrame, country: str = "NG") -> DataFrame:
    """Distinct cities of a country's airports, by popularity rank then name; compared without case."""
    spark = airports.sparkSession
    cities = (airports_of_country(airports, country).select(city_key(F.col("city")).alias("city"))
              .where(F.col("city").isNotNull()).distinct())
    ranks = F.broadcast(city_rank_table(spark))
    joined = cities.join(ranks, cities["city"] == ranks["rank_key"], "left")
    rank = F.coalesce(F.col("city_rank"), F.lit(OTHER_CITY_RANK)).cast("int")
    order = Window.orderBy(rank, F.col("city"))
    return joined.select("city", rank.alias("city_rank"), F.row_number().over(order).cast("int").alias("pos"))


def city_airports(airports: DataFrame) -> DataFrame:
    """(city key, airport IATA code) for every airport with a city."""
    return (airports.where(F.col("city").isNotNull())
            .select(city_key(F.col("city")).alias("city_key"), F.upper(F.col("iata_code")).alias("iata_code")))


# ---------------------------------------------------------------- jobs

def read_airport_files_job(spark: SparkSession, root: str) -> DataFrame:
    return read_airport_files(Tables(spark, root).airport_uploads)


def validate_airports(spark: SparkSession, root: str) -> DataFrame:
    rows = validation_errors(read_airport_files(Tables(spark, root).airport_uploads)
                             .where(F.col("file_kind") == "airport"))
    return rows.select("file_name", "row_num", (F.size("errors") == 0).alias("valid"), "errors")


def load_airport_files(spark: SparkSession, root: str, default_country: str = "NG",
                       output: str | None = None, rejects: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    table, rejected = load_airport_rows(t.airport_uploads, t.airports, default_country)
    if output:
        table.write.mode("overwrite").parquet(output)
    if rejects:
        rejected.write.mode("overwrite").parquet(rejects)
    return table


def apply_airport_cities(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    table = with_uploaded_cities(t.airports, t.airport_uploads)
    if output:
        table.write.mode("overwrite").parquet(output)
    return table


def apply_airport_countries(spark: SparkSession, root: str, output: str | None = None,
                            unresolved: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    table = with_directory_countries(t.airports, t.airport_uploads)
    if output:
        table.drop("resolved").write.mode("overwrite").parquet(output)
    if unresolved:
        table.where(~F.col("resolved")).select("icao_code", "iata_code").write.mode("overwrite").parquet(unresolved)
    return table


def normalize_airport_directory_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_airport_directory(Tables(spark, root).airport_uploads)


def new_airports(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded airport or directory rows whose ICAO and IATA codes are both unknown."""
    t = Tables(spark, root)
    rows = (t.airport_uploads.where(F.col("file_kind").isin("airport", "directory"))
            .select("file_name", "row_num", clean_code(F.col("icao_code")).alias("icao_code"),
                    clean_code(F.col("iata_code")).alias("iata_code")))
    icaos = t.airports.select(F.col("icao_code").alias("__i"))
    iatas = t.airports.select(F.col("iata_code").alias("__t"))
    rows = rows.join(icaos, rows["icao_code"] == icaos["__i"], "left_anti")
    return rows.join(iatas, rows["iata_code"] == iatas["__t"], "left_anti")


def airports_in_country(spark: SparkSession, root: str, country: str = "NG") -> DataFrame:
    return airports_of_country(Tables(spark, root).airports, country)


def airports_in_city(spark: SparkSession, root: str) -> DataFrame:
    """For each city named in requests, the sorted IATA codes of its airports (empty when none)."""
    t = Tables(spark, root)
    req = t.route_requests
    named = (req.select(city_key(F.col("origin_city")).alias("city_key"))
             .union(req.select(city_key(F.col("dest_city")).alias("city_key"))).distinct())
    codes = city_airports(t.airports).groupBy("city_key").agg(F.array_sort(F.collect_set("iata_code")).alias("codes"))
    joined = named.join(codes, "city_key", "left")
    return joined.select("city_key", F.coalesce(F.col("codes"), F.array().cast("array<string>")).alias("iata_codes"))


def ranked_cities(spark: SparkSession, root: str, country: str = "NG") -> DataFrame:
    return ranked_cities_from(Tables(spark, root).airports, country)
