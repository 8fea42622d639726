"""The warehouse built from a landing folder.

``Warehouse`` assembles extracts, cleaned feeds, dimensions, facts and the
fact union on first use and keeps them for the rest of the job.  Each
extract is staged to shared storage once, which fixes its contents, makes
its row count (and the empty-feed check) cheap, and lets the cleaned
incidents feed both dimensions and the incident fact without recomputing
the version merge.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from civicbeat.operators.joins import heavy_keys, ids_of, key_totals
from civicbeat.operators.star import DimensionStats, StarModel
from civicbeat.plans import clean as cleaning
from civicbeat.plans import dimensions, extract, facts
from civicbeat.plans.extract import CODE_COLUMNS, LOCATION_COLUMNS
from civicbeat.sources.landing import FEED_SCHEMAS, Landing
from civicbeat.sources.storage import collect_stages, publish_table, remove_folders, side_by_side, stage


def landing_fingerprint(spark: SparkSession, landing: Landing) -> tuple:
    """Size, file count and latest modification time of every feed.

    Two equal fingerprints mean the landing has not changed in between, so
    a model built from it can be reused.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for feed in FEEDS:
        path = jvm.org.apache.hadoop.fs.Path(landing.path(feed))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            parts.append((feed, None))
            continue
        summary = fs.getContentSummary(path)
        newest = max((st.getModificationTime() for st in fs.listStatus(path)), default=0)
        parts.append((feed, summary.getLength(), summary.getFileCount(), newest))
    return tuple(parts)


FEEDS = tuple(FEED_SCHEMAS)
_BUILT: dict[tuple, "Warehouse"] = {}


class Warehouse:
    """Lazily built tables of the warehouse over one landing folder."""

    def __init__(self, spark: SparkSession, landing: Landing | str, staged: bool = True):
        self.spark = spark
        self.landing = landing if isinstance(landing, Landing) else Landing(landing)
        self.staged = staged
        self.row_counts: dict[str, int] = {}
        self._staged: list[str] = []

    @classmethod
    def open(cls, spark: SparkSession, landing: Landing | str) -> "Warehouse":
        """The session's model of ``landing``, rebuilt only when the landing changed.

        Reports run one after another in a session share the staged extracts
        and dimensions instead of rebuilding them each time.
        """
        landing = landing if isinstance(landing, Landing) else Landing(landing)
        key = (id(spark.sparkContext), landing.root, landing_fingerprint(spark, landing))
        built = _BUILT.get(key)
        if built is None or built.spark is not spark:
            built = cls(spark, landing)
            # Models of other landings stay, so that changing between them stages nothing anew.
            for old in [k for k in _BUILT if k[0] != key[0] or k[1] == key[1]]:
                del _BUILT[old]
            _BUILT[key] = built
        return built

    def _fix(self, df: DataFrame, feed: str) -> DataFrame:
        if self.staged:
            with collect_stages() as made:
                df = stage(df, f"extract_{feed}", self.spark)
            self._staged += made
        self.row_counts[feed] = extract.require_rows(df, feed)
        return df

    def release(self) -> None:
        """Delete the staged intermediates this model wrote; the model and
        every DataFrame derived from it are unusable afterwards."""
        remove_folders(self.spark, self._staged)
        self._staged = []
        for key in [k for k, v in _BUILT.items() if v is self]:
            del _BUILT[key]

    # ----------------------------------------------------------- extracts
    @cached_property
    def incidents_extract(self) -> DataFrame:
        return self._fix(extract.extract_incidents(self.landing.incident_records(self.spark)), "incidents")

    @cached_property
    def weather_extract(self) -> DataFrame:
        return self._fix(extract.extract_weather(self.landing.weather_pages(self.spark)), "weather")

    @cached_property
    def parsed_pages(self) -> DataFrame:
        """All landed weather pages, each parsed once (see ``extract.classify_pages``)."""
        parsed = extract.classify_pages(self.landing.weather_pages(self.spark))
        if not self.staged:
            return parsed
        with collect_stages() as made:
            parsed = stage(parsed, "parsed_pages", self.spark)
        self._staged += made
        return parsed

    @cached_property
    def unemployment_extract(self) -> DataFrame:
        return self._fix(extract.extract_unemployment(self.landing.labor_series(self.spark)), "unemployment")

    @cached_property
    def graduation_extract(self) -> DataFrame:
        return self._fix(extract.extract_graduation(self.landing.report_cells(self.spark)), "graduation")

    def extracts(self) -> dict[str, DataFrame]:
        feeds = ["incidents", "weather", "unemployment", "graduation"]
        return dict(zip(feeds, side_by_side(*[lambda f=f: getattr(self, f"{f}_extract") for f in feeds])))

    # ------------------------------------------------------------ cleaned
    @cached_property
    def incidents(self) -> DataFrame:
        return cleaning.clean(self.incidents_extract, cleaning.INCIDENT_RULE)

    @cached_property
    def weather(self) -> DataFrame:
        return cleaning.clean(self.weather_extract, cleaning.WEATHER_RULE)

    @cached_property
    def unemployment(self) -> DataFrame:
        return cleaning.clean(self.unemployment_extract, cleaning.UNEMPLOYMENT_RULE)

    @cached_property
    def graduation(self) -> DataFrame:
        return cleaning.clean(self.graduation_extract, cleaning.GRADUATION_RULE)

    # --------------------------------------------------------- dimensions
    @cached_property
    def date_dim(self) -> DataFrame:
        return dimensions.date_dim(self.spark)

    @cached_property
    def _numbered_codes(self) -> DataFrame:
        with collect_stages() as made:
            out = dimensions.numbered_keys(self.incidents, CODE_COLUMNS, "code_id", name="crime_code_dim")
        self._staged += made
        return out

    @cached_property
    def _numbered_locations(self) -> DataFrame:
        with collect_stages() as made:
            out = dimensions.numbered_keys(self.incidents, LOCATION_COLUMNS, "location_id", name="location_dim")
        self._staged += made
        return out

    @cached_property
    def crime_code_dim(self) -> DataFrame:
        return self._numbered_codes.drop("rows")

    @cached_property
    def location_dim(self) -> DataFrame:
        return self._numbered_locations.drop("rows")

    def _key_stats(self, numbered: DataFrame, columns: list[str]) -> facts.KeyStats:
        size, rows = key_totals(numbered, "rows")
        return facts.KeyStats(size, heavy_keys(numbered, columns, "rows", rows))

    @cached_property
    def code_keys(self) -> facts.KeyStats:
        """Size of the code dimension and the codes holding a large share of incidents."""
        return self._key_stats(self._numbered_codes, CODE_COLUMNS)

    @cached_property
    def location_keys(self) -> facts.KeyStats:
        """Size of the location dimension and the places holding a large share of incidents."""
        return self._key_stats(self._numbered_locations, LOCATION_COLUMNS)

    # -------------------------------------------------------------- facts
    @cached_property
    def incident_fact(self) -> DataFrame:
        """Staged in the order of days, so that reports on a period read only its part."""
        return self._incident_fact(self.incidents)

    @cached_property
    def incident_fact_once(self) -> DataFrame:
        """The incident fact built from cleaned incidents without whole-row repeats."""
        return self._incident_fact(self.incidents, drop_repeats=True)

    def _incident_fact(self, incidents: DataFrame, drop_repeats: bool = False) -> DataFrame:
        fact = self._by_day(incidents, drop_repeats)
        if not self.staged:
            return fact
        with collect_stages() as made:
            fact = stage(fact, "incident_fact", self.spark)
        self._staged += made
        return fact

    def _by_day(self, incidents: DataFrame, drop_repeats: bool = False) -> DataFrame:
        fact = facts.incident_fact(incidents, self.location_dim, self.crime_code_dim,
                                   self.location_keys, self.code_keys, ["date"] if drop_repeats else [])
        # The ids split days that hold very many incidents.
        fact = fact.repartitionByRange("date_id", "location_id", "code_id")
        if drop_repeats:
            # With the time, the ids tell incidents apart as their places and codes do; repeats are in one partition by now.
            fact = cleaning.dedup_rows(fact).drop("date")
        return fact.sortWithinPartitions("date_id")

    def publish_incident_fact(self, name: str, folder: str) -> int:
        """Publish the incident fact as a table, which then also serves this model's reports; return its rows."""
        built = "incident_fact" in self.__dict__
        stored, rows = publish_table(self.incident_fact if built else self._by_day(self.incidents), name, folder)
        self.__dict__["incident_fact"] = stored
        return rows

    @cached_property
    def unemployment_fact(self) -> DataFrame:
        return facts.unemployment_fact(self.unemployment, self.date_dim)

    @cached_property
    def graduation_fact(self) -> DataFrame:
        return facts.graduation_fact(self.graduation, self.date_dim)

    @cached_property
    def weather_fact(self) -> DataFrame:
        return facts.weather_fact(self.weather)

    @cached_property
    def fact_union(self) -> DataFrame:
        return self._fact_union(self.incident_fact)

    def _fact_union(self, incident_fact: DataFrame) -> DataFrame:
        return facts.fact_union(incident_fact, self.unemployment_fact, self.graduation_fact,
                                self.weather_fact)

    def _dimension_stats(self, keys: facts.KeyStats, dim: DataFrame, columns: list[str],
                         id_col: str) -> DimensionStats:
        heavy_ids = None
        if keys.heavy is not None:
            heavy_ids = ids_of(keys.heavy, dim, columns, id_col)
        return DimensionStats(keys.size, heavy_ids)

    def star(self, drop_repeats: bool = False) -> StarModel:
        """The analysis model; with ``drop_repeats`` repeated incidents count once."""
        return StarModel(
            self._fact_union(self.incident_fact_once) if drop_repeats else self.fact_union, self.date_dim, self.location_dim, self.crime_code_dim,
            self._dimension_stats(self.location_keys, self.location_dim, LOCATION_COLUMNS, "location_id"),
            self._dimension_stats(self.code_keys, self.crime_code_dim, CODE_COLUMNS, "code_id"),
        )

    def tables(self) -> dict[str, DataFrame]:
        """The seven warehouse tables by their stored names."""
        return {
            "date_dim": self.date_dim,
            "crime_code_dim": self.crime_code_dim,
            "location_dim": self.location_dim,
            "incident_fact": self.incident_fact,
            "unemployment_fact": self.unemployment_fact,
            "graduation_rate_fact": self.graduation_fact,
            "weather_fact": self.weather_fact,
        }
