"""ECL jobs: per-loan exposure, LGD and ECL components, the flagship summary, provisions,
movements and the IFRS 9 reports built on the month-end run.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  Reports that compare run dates compute the run at consecutive
month ends with one PD model fitted at the latest date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio.operators import ecl as EC
from provisio.operators import lgd_model as LG
from provisio.operators import reports as RP
from provisio.params import DEFAULT_PARAMS
from provisio.plans import month_end as ME

AS_OF = DEFAULT_PARAMS.as_of


def _frame(spark, base):
    return ME.ecl_frame(spark, base, DEFAULT_PARAMS)


def _history(spark, base, n=2):
    return ME.ecl_history(spark, base, ME.month_ends_before(AS_OF, n))


# --------------------------------------------------------------------------- components


def exposure_at_default(spark: SparkSession, base: str) -> DataFrame:
    """Current exposure per loan (annuity balance, linear run-off, drawn plus converted undrawn)."""
    md = ME.whole_book(spark, base)
    return EC.exposure(md).select("loan_id", "ead")


def exposure_projection(spark: SparkSession, base: str) -> DataFrame:
    """Exposure in each of the next five years per loan."""
    md = ME.whole_book(spark, base)
    return EC.project_exposure(EC.exposure(md)).select("loan_id", "ead_by_year")


def ecl_overlays(spark: SparkSession, base: str) -> DataFrame:
    """Compounding management overlay factor per loan with the reasons that apply."""
    md = ME.whole_book(spark, base)
    return EC.overlays(md).select("loan_id", "overlay_factor", F.col("overlay_reasons").alias("reasons"))


def lgd_segment(spark: SparkSession, base: str) -> DataFrame:
    """LGD segment of every loan and its cured flag."""
    return LG.lgd_segment(ME.whole_book(spark, base)).select("loan_id", "lgd_segment", "cured")


def defaulted_loans(spark: SparkSession, base: str) -> DataFrame:
    """Defaulted population with months since default."""
    return LG.defaulted_loans(ME.modelling_table(spark, base)).select(
        "loan_id", "product", "lgd_target", "months_since_default")


def lgd_recovery_stats(spark: SparkSession, base: str) -> DataFrame:
    """LGD statistics of defaulted loans per product."""
    st = LG.recovery_stats(LG.defaulted_loans(ME.modelling_table(spark, base)))
    return st.select("product", "n", "mean_lgd", "std_lgd", "min_lgd", "median_lgd", "max_lgd", "mean_recovery",
                     "lgd_ltv_le_60", "lgd_ltv_le_80", "lgd_ltv_gt_80")


def lgd_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Expected, best-estimate and downturn LGD per segment and product, floored and capped."""
    seg = LG.lgd_segment(ME.modelling_table(spark, base))
    return LG.lgd_lookup(LG.defaulted_loans(seg))


def collateral_lgd(spark: SparkSession, base: str) -> DataFrame:
    """Collateral value and LGD of each secured loan."""
    md = ME.whole_book(spark, base)
    return LG.collateral_lgd(md.where(F.col("product").isin(*LG.SECURED))).select(
        "loan_id", "collateral_value", "collateral_lgd")


def lgd_macro_factors(spark: SparkSession, base: str) -> DataFrame:
    """LGD multipliers per scenario."""
    from provisio.operators.scenarios import weight_scenarios
    from provisio.sources import tables as T

    return LG.lgd_macro_factors(weight_scenarios(T.read_table(spark, base, "scenario_feed")))


def lgd_validation(spark: SparkSession, base: str) -> DataFrame:
    """Per product, errors of the modelled PIT LGD against the actual LGD of defaults."""
    df = ME.add_lgd(ME.modelling_table(spark, base))
    return LG.validate_lgd(df.where(F.col("target_default") == 1))


def lgd_model_run(spark: SparkSession, base: str) -> DataFrame:
    """LGD per loan and scenario: segment, collateral, PIT, TTC and downturn LGD scaled by the
    scenario factor (capped .99 for 12-month and lifetime, 1 for downturn)."""
    df = ME.add_lgd(ME.modelling_table(spark, base))
    sc = F.broadcast(ME.scenario_table(spark, base).select(F.inline("scenarios")))
    j = df.select("loan_id", "product", "lgd_segment", "collateral_value", "collateral_lgd", "seg_expected",
                  "seg_best", "seg_downturn", "lgd_pit", "lgd_ttc", "lgd_downturn_final", "lgd_grade",
                  "lgd_stage_adjusted").crossJoin(sc)
    l12, llife, ldown = LG.scenario_lgd(F.col("lgd_pit"), F.col("lgd_ttc"), F.col("lgd_downturn_final"),
                                        F.col("lgd_factor"))
    return j.select("loan_id", "scenario", "product", "lgd_segment", "collateral_value", "collateral_lgd",
                    F.col("seg_expected").alias("segment_lgd_expected"),
                    F.col("seg_best").alias("segment_lgd_best"),
                    F.col("seg_downturn").alias("segment_lgd_downturn"),
                    "lgd_pit", "lgd_ttc", F.col("lgd_downturn_final").alias("lgd_downturn"), "lgd_grade",
                    "lgd_stage_adjusted", l12.alias("lgd_12m"), llife.alias("lgd_lifetime"),
                    ldown.alias("lgd_downturn_scenario"))


# --------------------------------------------------------------------------- ECL per loan


def ecl_12m_lifetime(spark: SparkSession, base: str) -> DataFrame:
    """Capped 12-month ECL and discounted five-year-plus-tail lifetime ECL per loan."""
    return _frame(spark, base).select(
        "loan_id", "product", "stage", "ead", "pd_12m", "lgd_12m", "ecl_12m_capped", "pd_lifetime",
        "lgd_lifetime", "remaining_term", "ecl_lifetime_discounted")


def weighted_ecl(spark: SparkSession, base: str) -> DataFrame:
    """Booked ECL per loan (scenario 'weighted') and each scenario's ECL per loan, in one table."""
    df = _frame(spark, base)
    per = ME.scenario_rows(df).select(
        "loan_id", "scenario", "scenario_weight", "stage", "ead", "pd_12m", "pd_lifetime", "lgd_12m",
        "lgd_lifetime", "ecl_12m", "ecl_lifetime",
        F.when(F.col("stage").isin(2, 3), F.col("ecl_lifetime")).otherwise(F.col("ecl_12m")).alias("ecl_weighted"),
        F.lit(None).cast("double").alias("overlay_factor"), F.lit(None).cast("string").alias("overlay_reasons"),
        F.lit(None).cast("double").alias("ecl_amount"), F.lit(None).cast("double").alias("coverage_ratio"))
    booked = df.select(
        "loan_id", F.lit("weighted").alias("scenario"), F.lit(1.0).alias("scenario_weight"), "stage", "ead",
        "pd_12m", "pd_lifetime", "lgd_12m", "lgd_lifetime", "ecl_12m", "ecl_lifetime", "ecl_weighted",
        "overlay_factor", "overlay_reasons", "ecl_amount", "coverage_ratio")
    return booked.unionByName(per)


def month_end_ecl_run(spark: SparkSession, base: str) -> DataFrame:
    """The month-end run's per-loan ECL results table at the snapshot date."""
    return ME.ecl_results(_frame(spark, base))


def ecl_summary(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: accounts, amounts, exposure, ECL, coverage and ECL per stage by product and stage plus TOTAL."""
    return EC.ecl_summary(_frame(spark, base))


def collective_provisions(spark: SparkSession, base: str) -> DataFrame:
    """Provisions by product and stage with horizon split, scenario contributions and annualised rate."""
    return EC.collective_provisions(_frame(spark, base))


def portfolio_current(spark: SparkSession, base: str) -> DataFrame:
    """Every loan with its ledger features and its latest baseline-scenario ECL."""
    from provisio.operators import features as FE
    from provisio.sources import tables as T

    snap = FE.ledger_snapshot(
        T.loans(spark, base), FE.payment_aggregate(T.payments(spark, base), AS_OF), AS_OF)
    base_ecl = ME.scenario_rows(_frame(spark, base)).where(F.col("scenario") == "baseline").select(
        "loan_id", F.col("pd_12m").alias("baseline_pd_12m"), F.col("lgd_12m").alias("baseline_lgd"),
        F.col("ecl_12m").alias("baseline_ecl_12m"), F.col("ecl_lifetime").alias("baseline_ecl_lifetime"),
        F.lit(AS_OF).alias("calculation_date"))
    return snap.join(base_ecl, "loan_id", "left")


def component_audit(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """PD, LGD and EAD of the ``n`` lowest loan ids as (loan, component, value) rows."""
    df = _frame(spark, base)
    ids = df.select("loan_id").orderBy("loan_id").limit(n)
    pick = df.join(F.broadcast(ids), "loan_id", "left_semi")
    return pick.select("loan_id", "product", "stage", "pd_12m", "lgd_12m", "ead").unpivot(
        ["loan_id", "product", "stage"], ["pd_12m", "lgd_12m", "ead"], "component", "value")


# --------------------------------------------------------------------------- reports


def ecl_disclosure(spark: SparkSession, base: str) -> DataFrame:
    """IFRS 9 disclosure by product and stage plus TOTAL: gross, allowance, net, PD, LGD, coverage %."""
    return RP.disclosure(ME.ecl_results(_frame(spark, base)))


def ecl_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Count, exposure and both ECLs by product x stage with all margins, and by scenario."""
    return RP.crosstab(_frame(spark, base))


def quarterly_provisions(spark: SparkSession, base: str) -> DataFrame:
    """Provisions per stage, exposure and coverage by product with a total, at the quarter end."""
    return RP.quarterly_provisions(ME.ecl_results(_frame(spark, base)))


def ecl_movement(spark: SparkSession, base: str) -> DataFrame:
    """Opening to closing ECL by product and stage between the last two month-end runs."""
    h = _history(spark, base)
    prior_d, cur_d = ME.month_ends_before(AS_OF, 2)
    return EC.ecl_movement(h.where(F.col("calculation_date") == F.lit(cur_d)),
                           h.where(F.col("calculation_date") == F.lit(prior_d)))


def allowance_rollforward(spark: SparkSession, base: str) -> DataFrame:
    """Allowance roll-forward for the latest month, by stage: opening, originations, derecognitions,
    transfers in and out, remeasurement and closing."""
    h = _history(spark, base)
    prior_d, cur_d = ME.month_ends_before(AS_OF, 2)
    return RP.allowance_rollforward(h.where(F.col("calculation_date") == F.lit(cur_d)),
                                    h.where(F.col("calculation_date") == F.lit(prior_d)))


def migration_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Stage migration between consecutive month ends: counts and ECL change by from- and to-stage."""
    h = _history(spark, base)
    return RP.migration_matrix(h)


def key_risk_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Per run date: stage 2 and 3 exposure shares, coverage, mean PD and LGD, concentration, ECL CV."""
    return RP.key_risk_indicators(_history(spark, base, 3))


def vintage_analysis(spark: SparkSession, base: str) -> DataFrame:
    """By origination quarter, product and months on book: amounts, mean PD, stage 3 rate, coverage."""
    df = _frame(spark, base)
    return RP.vintage_analysis(df)


def executive_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures with the month's ECL change, top product and the PD back-test error."""
    return RP.executive_dashboard(_history(spark, base), _frame(spark, base))
