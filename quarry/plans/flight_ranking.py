"""End-to-end flight ranking: which scheduled flights are most likely to leave late.

Steps: stack both flight files, number category values, build features, split
each modelled origin's history 82/18 by a hash of the flight id, standardise
on training rows, train one linear SVM per origin, measure AUC on the test
rows, score scheduled flights as prediction × AUC and rank them.

Models are appended to ``<work_dir>/models`` one wave of origins at a time,
so a rerun after a stop trains only the origins still missing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import flights as FL
from quarry.operators import models as M
from quarry.operators.joins import join_keys
from quarry.operators.ranking import global_rank
from quarry.session import materialize, persisted, scratch_path
from quarry.sources.flights import read_flights, union_flights
from quarry.sources.sinks import write_ranked

WAVE_SIZE = 64


class FlightModelRun:
    """The shared, materialised intermediate tables of one modelling run."""

    def __init__(self, history: DataFrame, schedule: DataFrame, work_dir: str | None = None,
                 wave_size: int = WAVE_SIZE, max_airports: int | None = None):
        self.spark = history.sparkSession
        self.history = history
        # A limited run scores the flights of the first airports only; codes still cover both whole files.
        self.all_flights = union_flights(history, schedule)
        if max_airports is not None:
            covered = FL.origin_run_list(self.all_flights, max_airports).select(F.col("airport").alias("origin"))
            schedule = join_keys(schedule, materialize(covered, "run-list"), "origin", "left_semi")
        self.schedule = schedule
        self.work_dir = work_dir
        self.wave_size = wave_size
        self._cache: dict[str, DataFrame] = {}

    def _once(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def origins(self) -> DataFrame:
        return self._once("origins", lambda: persisted(M.modelled_origins(self.history, self.schedule)))

    @property
    def features(self) -> DataFrame:
        return self._once("features", lambda: FL.flight_features(union_flights(self.history, self.schedule), FL.category_codes(self.all_flights)))

    @property
    def rows(self) -> DataFrame:
        return self._once("rows", lambda: persisted(M.modelling_rows(self.features, self.origins)))

    @property
    def scalers(self) -> DataFrame:
        return self._once("scalers", lambda: persisted(M.fit_scalers(self.rows)))

    @property
    def standardized(self) -> DataFrame:
        return self._once("standardized", lambda: persisted(M.standardize(self.rows, self.scalers)))

    @property
    def models(self) -> DataFrame:
        def build():
            train = self.standardized.where(F.col("kind") == "train")
            if self.work_dir is None:
                return persisted(M.fit_svms(train))
            return fit_svms_resumable(train, f"{self.work_dir.rstrip('/')}/models", self.wave_size)
        return self._once("models", build)

    @property
    def predictions(self) -> DataFrame:
        return self._once("predictions", lambda: persisted(M.predict(self.standardized, self.models)))

    @property
    def auc(self) -> DataFrame:
        return self._once("auc", lambda: M.test_auc(self.predictions, self.origins))

    @property
    def scores(self) -> DataFrame:
        return self._once("scores", lambda: M.scheduled_scores(self.schedule, self.history, self.predictions,
                                                               self.auc))

    def ranked(self) -> DataFrame:
        ranked = global_rank(self.scores.select("flight_id", "origin", "score"),
                             [F.desc("score"), F.desc("flight_id")])
        return ranked.select("rank", "flight_id", "origin", "score")


def fit_svms_resumable(train: DataFrame, model_dir: str, wave_size: int = WAVE_SIZE) -> DataFrame:
    """Train the origins that ``model_dir`` does not hold yet, a wave at a time, appending each wave.

    Models lie in a folder named after their training rows, so a run on other
    rows never takes up old models.
    """
    spark = train.sparkSession
    n, mark = train.agg(F.count("*"), F.bit_xor(F.xxhash64("flight_id", "label", "features"))).first()
    model_dir = f"{model_dir}/rows={n}-{(mark or 0) & (1 << 64) - 1:016x}"
    done: set = set()
    try:
        done = {r["origin"] for r in spark.read.parquet(model_dir).select("origin").distinct().collect()}
    except AnalysisException:
        pass
    pending = sorted(r["origin"] for r in train.select("origin").distinct().collect() if r["origin"] not in done)
    for start in range(0, len(pending), wave_size):
        wave = pending[start:start + wave_size]
        M.fit_svms(train.where(F.col("origin").isin(wave))).write.mode("append").parquet(model_dir)
    try:
        return spark.read.parquet(model_dir)
    except AnalysisException:
        return spark.createDataFrame([], M.MODEL_SCHEMA)


def rank_flights(history: DataFrame, schedule: DataFrame, work_dir: str | None = None,
                 output: str | None = None, max_airports: int | None = None) -> DataFrame:
    """(rank, flight_id, origin, score) for every scheduled flight; optionally write the ids in rank order.

    ``max_airports`` limits a trial run to flights from the first airports in text order.
    """
    run = FlightModelRun(history, schedule, work_dir or scratch_path(history.sparkSession, "flight-run"), max_airports=max_airports)
    ranked = materialize(run.ranked(), "flight-ranking")
    if output:
        write_ranked(ranked, output, order=["rank"], columns=["flight_id"])
    return ranked


def rank_scheduled_flights(spark: SparkSession, history_paths, schedule_paths, work_dir: str | None = None,
                           output: str | None = None, max_airports: int | None = None) -> DataFrame:
    """The whole job from the two headerless CSV flight files."""
    return rank_flights(read_flights(spark, history_paths), read_flights(spark, schedule_paths), work_dir, output, max_airports)
