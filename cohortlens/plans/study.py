"""One study run: the input tables, the build stages and where they are written.

A ``Study`` reads each input once (declared columns only) and builds the
stages on demand.  With a work folder, every build stage is written there as
Parquet (replacing any earlier copy) and read back, which

* keeps each later plan small (the lineage stops at the written table),
* lets several reports share one computed stage, and
* makes a rerun after a stop rebuild each table instead of appending to it.

On a cluster the work folder lives under ``spark.checkpoint.dir`` so every
executor can read it.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.plans import claim_checks as K
from cohortlens.plans import claim_records as R
from cohortlens.plans import codes as C
from cohortlens.plans import deliveries as D
from cohortlens.plans import followup as FU
from cohortlens.plans import infants as I
from cohortlens.plans import person_years as Y
from cohortlens.plans import postpartum as P
from cohortlens.plans.build import finished_tables
from cohortlens.session import apply_settings, new_work_dir
from cohortlens.sources.by_person import SLOT, LinesByPerson, store_by_person
from cohortlens.sources.sinks import replace_table
from cohortlens.sources.tables import read_table


# Stages shared by many reports: writing these once keeps report plans small
# without paying a write for every step of the builds.
HUB_STAGES = frozenset({
    "infant_spine", "birth_dates", "birth_flags", "mothers", "infant_records", "delivery_hits", "delivery_staged", "delivery_qualified", "delivery_episodes",
    "postpartum_records", "uncovered_lines", "claimant_sketches", "claim_records", "followup_records",
    "newborn_person_years", "delivery_person_years",
})


class Study:
    """Inputs under ``location`` plus lazily built, optionally written, stages."""

    def __init__(self, spark: SparkSession, location: str, cfg: StudyConfig = DEFAULT, work_dir: str | None = None,
                 written: frozenset[str] | None = None, finished: dict[str, str] | None = None, by_person: bool = False):
        self.spark = spark
        self.location = location
        self.cfg = cfg
        self.work_dir = work_dir.rstrip("/") if work_dir else None
        self.written = written
        self._frames: dict[str, DataFrame] = {}
        self.finished = finished or {}
        self.by_person = by_person
        self._claim_store: LinesByPerson | None = None
        self._lock = threading.Lock()
        self._building: dict[str, threading.Lock] = {}

    @classmethod
    def open(cls, spark: SparkSession, location: str, cfg: StudyConfig = DEFAULT, persist: bool = True,
             written: frozenset[str] | None = None, work_dir: str | None = None, by_person: bool = False) -> "Study":
        """A study whose stages are written to ``work_dir``, or to a fresh folder under the checkpoint root.

        ``written`` limits the written stages to those names (``None`` writes
        every build stage); the others stay part of the lazy plan.  With
        ``by_person`` the claim lines are stored by person first, which pays if
        several stages read them.
        """
        apply_settings(spark)
        folder = work_dir or (new_work_dir(spark, "study") if persist else None)
        return cls(spark, location, cfg, folder, written, by_person=by_person)

    @classmethod
    def reopen(cls, spark: SparkSession, location: str, build_dir: str, cfg: StudyConfig = DEFAULT) -> "Study":
        """A study over the newest finished build in ``build_dir`` (see ``build_study``).

        Its tables are read, not built again; stages that it lacks are derived
        from them and the inputs.
        """
        apply_settings(spark)
        return cls(spark, location, cfg, new_work_dir(spark, "study"), HUB_STAGES, finished_tables(spark, location, build_dir, cfg))

    # inputs -------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        key = f"input:{name}"
        if key not in self._frames:
            self._frames[key] = read_table(self.spark, self.location, name)
        return self._frames[key]

    def _stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._lock:
            building = self._building.setdefault(name, threading.Lock())
        with building:  # two threads that need a stage build it once
            if name not in self._frames:
                if name in self.finished:
                    df = self.spark.read.parquet(self.finished[name])
                else:
                    df = build()
                    if self.work_dir and (self.written is None or name in self.written):
                        df = replace_table(df, f"{self.work_dir}/{name}")
                self._frames[name] = df
        return self._frames[name]

    def prepare(self, shared: Sequence[str], *chains: Sequence[str]) -> "Study":
        """Build ``shared`` stages, then each chain of stages in its own driver thread.

        Chains that only share the ``shared`` stages run as concurrent Spark
        jobs, so one chain's single-task scans or small stages do not leave the
        cluster idle while another waits.
        """
        for name in shared:
            getattr(self, name)
        if chains:
            with ThreadPoolExecutor(max_workers=len(chains)) as pool:
                list(pool.map(lambda chain: [getattr(self, n) for n in chain], chains))
        return self

    def prepare_infants(self) -> "Study":
        """Build the infant stages with the three independent branches side by side."""
        return self.prepare(["code_list", "infant_spine"], ["infant_segments", "infant_pick"],
                            ["newborn_hits", "newborn_timing"], ["any_claim_timing"])

    def prepare_person_years(self) -> "Study":
        """Build the newborn and delivery person-year stages side by side."""
        return self.prepare(["code_list"], ["newborn_flagged", "newborn_records", "newborn_person_years"],
                            ["delivery_flagged", "delivery_records", "delivery_person_years"])

    # code lists and benchmark ---------------------------------------------
    @property
    def code_list(self) -> DataFrame:
        return self._stage("code_list", lambda: C.build_code_list(self.table("code_sheets")))

    @property
    def benchmark(self) -> DataFrame:
        return self._stage("benchmark", lambda: C.load_benchmark(self.table("vital_stats")))

    @property
    def benchmark_long(self) -> DataFrame:
        return C.benchmark_long(self.benchmark, self.cfg.benchmark_first_year, self.cfg.last_report_year)

    @property
    def claim_store(self) -> LinesByPerson:
        """The claim lines stored by person in this run's folder."""
        with self._lock:
            building = self._building.setdefault("claim_store", threading.Lock())
        with building:
            if self._claim_store is None:
                self._claim_store = store_by_person(self.table("medical_adj"), f"{self.work_dir}/claim_lines")
        return self._claim_store

    # persons ---------------------------------------------------------------
    # Written before claims are joined to them: a join between two scans lets
    # Spark split a person with very many claims over several tasks.
    @property
    def birth_dates(self) -> DataFrame:
        return self._stage("birth_dates", lambda: I.collapse_dob(self.table("dob")))

    @property
    def birth_flags(self) -> DataFrame:
        return self._stage("birth_flags", lambda: Y.dob_flags(self.table("dob")))

    @property
    def mothers(self) -> DataFrame:
        return self._stage("mothers", lambda: D.mothers(self.delivery_staged, self.cfg))

    # infant build ---------------------------------------------------------
    @property
    def infant_spine(self) -> DataFrame:
        return self._stage("infant_spine", lambda: I.infant_spine(self.table("dob"), self.cfg))

    @property
    def infant_segments(self) -> DataFrame:
        return self._stage("infant_segments", lambda: I.enrollment_segments(
            self.table("agg_yrmon_plan"), self.infant_spine, self.cfg.earliest_month))

    @property
    def infant_pick(self) -> DataFrame:
        return self._stage("infant_pick", lambda: I.pick_segment(
            I.segment_distances(self.infant_spine, self.infant_segments)))

    @property
    def newborn_hits(self) -> DataFrame:
        return self._stage("newborn_hits", lambda: I.newborn_hits(
            self.table("med_dx"), self.table("medical_adj"), self.code_list, self.infant_spine))

    @property
    def newborn_timing(self) -> DataFrame:
        return self._stage("newborn_timing", lambda: I.newborn_timing(self.newborn_hits))

    @property
    def any_claim_timing(self) -> DataFrame:
        def build() -> DataFrame:
            if not self.by_person:
                return I.any_claim_timing(self.table("medical_adj"), self.infant_spine, self.cfg)
            return I.any_claim_timing(self.claim_store.lines, self.claim_store.per_slot(self.infant_spine), self.cfg, [SLOT])

        return self._stage("any_claim_timing", build)

    @property
    def infant_enrollment(self) -> DataFrame:
        """Cohort infants with payer and days to coverage; reads no claims."""
        return I.infant_enrollment(self.infant_spine, self.infant_pick)

    @property
    def infant_records(self) -> DataFrame:
        if not {"infant_records"} & {*self._frames, *self.finished} and self.work_dir:
            self.prepare_infants()
        return self._stage("infant_records", lambda: I.infant_records(
            self.infant_spine, self.infant_pick, self.newborn_timing, self.any_claim_timing, self.cfg))

    @property
    def followup_records(self) -> DataFrame:
        return self._stage("followup_records", lambda: FU.followup_records(self.infant_spine, self.infant_pick, self.table("medical_adj"), self.cfg))

    # claims of any kind ---------------------------------------------------
    @property
    def claim_records(self) -> DataFrame:
        return self._stage("claim_records", lambda: R.clustered_by_person(R.claim_records(self.table("medical_adj"), self.table("med_dx"))))

    # delivery build -------------------------------------------------------
    @property
    def delivery_hits(self) -> DataFrame:
        return self._stage("delivery_hits", lambda: D.delivery_hits(
            self.table("med_dx"), self.table("medical_adj"), self.code_list))

    @property
    def claim_spans(self) -> DataFrame:
        def build() -> DataFrame:
            if not self.by_person:
                return D.claim_spans(self.table("medical_adj"), self.delivery_hits)
            return D.claim_spans(self.claim_store.lines, self.delivery_hits, [SLOT])

        return self._stage("claim_spans", build)

    @property
    def delivery_staged(self) -> DataFrame:
        return self._stage("delivery_staged", lambda: D.stage_claims(
            self.delivery_hits, self.claim_spans, self.birth_dates))

    @property
    def delivery_qualified(self) -> DataFrame:
        return self._stage("delivery_qualified", lambda: D.qualify_mothers(self.delivery_staged, self.mothers))

    @property
    def delivery_claim_episodes(self) -> DataFrame:
        return self._stage("delivery_claim_episodes", lambda: D.assign_episodes(self.delivery_qualified, self.cfg))

    @property
    def episodes_all_years(self) -> DataFrame:
        return self._stage("episodes_all_years", lambda: D.summarise_episodes(self.delivery_claim_episodes))

    @property
    def delivery_episodes(self) -> DataFrame:
        return self._stage("delivery_episodes", lambda: D.episode_payer(
            self.episodes_all_years, self.table("agg_yr_plan"), self.cfg))

    @property
    def postpartum_records(self) -> DataFrame:
        return self._stage("postpartum_records", lambda: P.postpartum_records(
            self.delivery_episodes, self.table("medical_adj"), self.table("agg_yrmon_plan"), self.cfg))

    @property
    def uncovered_lines(self) -> DataFrame:
        return self._stage("uncovered_lines", lambda: K.uncovered_lines(self.table("medical_adj"), self.table("agg_yrmon_plan")))

    @property
    def claimant_sketches(self) -> DataFrame:
        return self._stage("claimant_sketches", lambda: K.claimant_sketches(self.table("med_dx"), self.code_list))

    @property
    def delivery_counts(self) -> DataFrame:
        return D.delivery_counts(self.delivery_episodes)

    # person-year builds ---------------------------------------------------
    @property
    def newborn_flagged(self) -> DataFrame:
        return self._stage("newborn_flagged", lambda: Y.flag_newborn_claims(
            Y.newborn_code_hits(self.table("med_dx"), self.table("medical_adj"), self.code_list),
            self.birth_flags, self.cfg))

    @property
    def newborn_records(self) -> DataFrame:
        return self._stage("newborn_records", lambda: Y.newborn_person_years(self.newborn_flagged))

    @property
    def newborn_person_years(self) -> DataFrame:
        return self._stage("newborn_person_years", lambda: Y.person_year_payer(
            self.newborn_records, self.table("agg_yr_plan"), self.cfg))

    @property
    def delivery_flagged(self) -> DataFrame:
        return self._stage("delivery_flagged", lambda: Y.flag_delivery_claims(
            Y.delivery_code_hits_untrimmed(self.table("med_dx"), self.table("medical_adj"), self.code_list),
            self.birth_flags, self.cfg))

    @property
    def delivery_records(self) -> DataFrame:
        return self._stage("delivery_records", lambda: Y.delivery_person_years(self.delivery_flagged))

    @property
    def delivery_person_years(self) -> DataFrame:
        return self._stage("delivery_person_years", lambda: Y.person_year_payer(
            self.delivery_records, self.table("agg_yr_plan"), self.cfg))

    @property
    def newborn_stages(self) -> DataFrame:
        return self._stage("newborn_stages", lambda: Y.newborn_stages(self.newborn_person_years))

    @property
    def delivery_stages(self) -> DataFrame:
        return self._stage("delivery_stages", lambda: Y.delivery_stages(self.delivery_person_years))

    @property
    def newborn_hits_untrimmed(self) -> DataFrame:
        """Untrimmed newborn hits without birth-date columns (input of the enrollment-age counts)."""
        return Y.newborn_code_hits(self.table("med_dx"), self.table("medical_adj"), self.code_list)

    @property
    def delivery_hits_untrimmed(self) -> DataFrame:
        return Y.delivery_code_hits_untrimmed(self.table("med_dx"), self.table("medical_adj"), self.code_list)
