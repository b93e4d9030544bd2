"""Models of the study: the ridge-penalised complaint model, hourly demand, trend curves and
cross-validated feature comparisons.

Closed forms and grouped moments keep every fit on Spark: the data are reduced by aggregation,
small systems are solved per group, and predictions are Column arithmetic. Spark ML estimators
are used where a stored, reloadable model is part of the job.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylink.operators.linalg import fit_grouped, moment_aggs, predict, solve_normal_equations

GLM_PENALTY = 0.3
PENALTY_PATH = [round(0.1 * k, 1) for k in range(1, 100)]


# --- complaint model: complaints ~ pickups with a ridge penalty --------------------------------

def ridge_moments(df: DataFrame, x: str = "n_pickups", y: str = "n_complaints") -> DataFrame:
    """One row of population moments of (x, y)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
                  F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"),
                  F.stddev_pop(y).alias("sy"))


def ridge_line(moments: DataFrame, penalty) -> DataFrame:
    """Slope and intercept of the Gaussian identity-link fit with ridge ``penalty``.

    The penalty is scaled the way Spark's GLM standardises it for one feature:
    ``slope = cov(x, y) / (var(x) * (1 + penalty / sd(y)))``.
    """
    lam = F.lit(penalty) if not hasattr(penalty, "alias") else penalty
    slope = F.when((F.col("vx") != 0) & (F.col("sy") != 0),
                   F.col("cxy") / (F.col("vx") * (1 + lam / F.col("sy"))))
    return (moments.withColumn("slope", slope)
            .withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx")))


def fit_complaint_glm(activity: DataFrame, penalty: float = GLM_PENALTY) -> DataFrame:
    """Intercept, slope and row count of the complaint model at ``penalty``."""
    return ridge_line(ridge_moments(activity), penalty).select("intercept", "slope", "n_rows")


def glm_regularization_path(activity: DataFrame, penalties=PENALTY_PATH) -> DataFrame:
    """The complaint model refitted for each penalty, from one pass of moments."""
    path = ridge_moments(activity).withColumn(
        "reg_param", F.explode(F.array(*[F.lit(float(p)) for p in penalties])))
    return ridge_line(path, F.col("reg_param")).select(
        F.round("reg_param", 1).alias("reg_param"), "intercept", "slope")


def _fitted(activity: DataFrame, penalty: float) -> DataFrame:
    line = ridge_line(ridge_moments(activity), penalty).select("intercept", "slope", "my")
    return (activity.withColumn("__one", F.lit(1))
            .join(F.broadcast(line.withColumn("__one", F.lit(1))), "__one").drop("__one")
            .withColumn("label", F.col("n_complaints").cast("double"))
            .withColumn("prediction", F.col("intercept") + F.col("slope") * F.col("n_pickups")))


def glm_residuals(activity: DataFrame, penalty: float = GLM_PENALTY) -> DataFrame:
    """Per zone: label, fitted value and residual of the complaint model."""
    return _fitted(activity, penalty).select(
        "zone_id", "label", "prediction", (F.col("label") - F.col("prediction")).alias("residual"))


def glm_diagnostics(activity: DataFrame, penalty: float = GLM_PENALTY) -> DataFrame:
    """Dispersion, deviances with their degrees of freedom, and AIC of the complaint model."""
    fitted = _fitted(activity, penalty)
    agg = fitted.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.sum((F.col("label") - F.col("prediction")) ** 2).alias("rss"),
                     F.sum((F.col("label") - F.col("my")) ** 2).alias("null_deviance"))
    n, rss = F.col("n_rows"), F.col("rss")
    return agg.select(
        "n_rows", F.try_divide(rss, (n - 2).cast("double")).alias("dispersion"), "null_deviance",
        rss.alias("residual_deviance"), (n - 1).alias("df_null"), (n - 2).alias("df_residual"),
        (n * (F.log(2 * math.pi * rss / n) + 1) + 6).alias("aic"))


def complaint_model_coefficients(activity: DataFrame) -> DataFrame:
    """Estimate, standard error, t and p value of the intercept and slope without a penalty.

    The table has one row per zone. With fewer than three zones there is nothing to judge errors
    by, and with equal pickups everywhere no line; the values concerned are null.
    """
    data = activity.select(F.col("n_complaints").cast("double").alias("label"),
                           array_to_vector(F.array(F.col("n_pickups").cast("double"))).alias("features"), "n_pickups").cache()
    schema = "term string, estimate double, std_error double, t_value double, p_value double"
    terms = ("intercept", "n_pickups")
    n, low, high = data.agg(F.count(F.lit(1)), F.min("n_pickups"), F.max("n_pickups")).first()
    if n < 2 or low == high:
        return activity.sparkSession.createDataFrame([(t, None, None, None, None) for t in terms], schema)
    if n == 2:
        line = ridge_line(ridge_moments(activity), 0.0).select("intercept", "slope").first()
        return activity.sparkSession.createDataFrame([(t, v, None, None, None) for t, v in zip(terms, line)], schema)
    model = GeneralizedLinearRegression(family="gaussian", link="identity").fit(data)
    found = model.summary
    # Spark lists the slope first and the intercept last.
    estimates = (model.intercept, model.coefficients[0])
    rows = []
    for term, estimate, error, t, p in zip(terms, estimates, *(tuple(reversed(x)) for x in (
            found.coefficientStandardErrors, found.tValues, found.pValues))):
        rows.append((term, float(estimate), float(error), float(t) if error else None, round(float(p), 6) if error else None))
    return activity.sparkSession.createDataFrame(rows, schema)


def fit_glm_model(activity: DataFrame, path: str, penalty: float = GLM_PENALTY) -> PipelineModel:
    """Fit the complaint model with Spark ML's GLM, save it to ``path`` and reload it."""
    assembler = VectorAssembler(inputCols=["n_pickups"], outputCol="features")
    glm = GeneralizedLinearRegression(family="gaussian", link="identity", maxIter=10,
                                      regParam=penalty, labelCol="label")
    data = activity.withColumn("label", F.col("n_complaints").cast("double")) \
        .withColumn("n_pickups", F.col("n_pickups").cast("double"))
    Pipeline(stages=[assembler, glm]).fit(data).write().overwrite().save(path)
    return PipelineModel.load(path)


# --- hourly demand ----------------------------------------------------------------------------

DEMAND_NUMERIC = ["total_amount_hour", "passenger_count_hour", "trip_distance_hour", "rain_hour"]


def demand_rows(facts: DataFrame) -> DataFrame:
    rows = facts
    for c in ["pickup_location_id"] + DEMAND_NUMERIC:
        rows = rows.where(F.col(c).isNotNull())
    return (rows.withColumn("hour_of_day", F.hour("hour").cast("string"))
            .withColumn("zone_level", F.col("pickup_location_id").cast("string"))
            .withColumn("label", F.col("n_pickups_hour").cast("double")))


def demand_estimator() -> Pipeline:
    """Linear model of hourly pickups on hour of day and zone (indicators) and the hourly means.

    Rows of an hour or zone that the fitting rows lack are left out of scoring.
    """
    return Pipeline(stages=[
        StringIndexer(inputCols=["hour_of_day", "zone_level"], outputCols=["hod_idx", "zone_idx"],
                      stringOrderType="alphabetAsc", handleInvalid="skip"),
        OneHotEncoder(inputCols=["hod_idx", "zone_idx"], outputCols=["hod_vec", "zone_vec"]),
        VectorAssembler(inputCols=["hod_vec", "zone_vec"] + DEMAND_NUMERIC, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", solver="normal", fitIntercept=True),
    ])


def demand_setting(estimator: Pipeline, penalty: float) -> dict:
    """Parameters of :func:`demand_estimator` for a ridge penalty.

    Without a penalty, one indicator of each category is left out, as the intercept stands for
    it; with one, every indicator has a weight, so that no level is treated apart.
    """
    stages = estimator.getStages()
    encoder, linear = stages[1], stages[-1]
    return {encoder.dropLast: penalty == 0, linear.regParam: float(penalty), linear.standardization: penalty != 0}


def fit_demand_model(facts: DataFrame, path: str, penalty: float = 0.0) -> DataFrame:
    """Least squares of hourly pickups on hour of day and zone (indicators), the four hourly means
    and an intercept; the model is saved, reloaded and scores every row.

    ``facts`` is read several times; hand in a stored table.
    """
    rows = demand_rows(facts)
    estimator = demand_estimator()
    estimator.fit(rows, demand_setting(estimator, penalty)).write().overwrite().save(path)
    model = PipelineModel.load(path)
    return model.transform(rows).select("year", "month", "hour", "pickup_location_id", "station",
                                        "payment_type", "n_pickups_hour", "prediction")


def cross_validate(rows: DataFrame, estimator: Estimator, settings: list[dict], fold_col: str = "fold",
                   label_col: str = "label") -> list[tuple[int, float | None]]:
    """Rows scored and mean squared error of each setting of any regression estimator.

    Each fold is predicted by a model fitted on all others. Folds without other rows to fit on
    are not scored; a setting that scores no row has no error.
    """
    folds = [r[0] for r in rows.select(fold_col).distinct().orderBy(fold_col).collect()]
    error = (F.col(label_col) - F.col("prediction")) ** 2
    found = []
    for setting in settings:
        scored, total = 0, 0.0
        for fold in folds if len(folds) > 1 else []:
            model = estimator.fit(rows.where(F.col(fold_col) != fold), setting)
            n, squares = model.transform(rows.where(F.col(fold_col) == fold)).agg(F.count(error), F.sum(error)).first()
            scored, total = scored + n, total + (squares or 0.0)
        found.append((scored, total / scored if scored else None))
    return found


DEMAND_PENALTIES = (0.0, 100.0)


def tune_demand_penalty(facts: DataFrame, penalties=DEMAND_PENALTIES, folds: int = 5, path: str | None = None) -> DataFrame:
    """Cross-validated error of the demand model for each penalty; the best is marked ``chosen``.

    Days of the month are dealt into folds. Equal errors go to the smaller penalty. With a
    ``path``, the chosen model is fitted on all rows and saved there. ``facts`` is read several times; hand in a
    stored table.
    """
    rows = demand_rows(facts).withColumn("fold", F.dayofmonth("hour") % folds)
    estimator = demand_estimator()
    penalties = sorted(penalties)
    found = cross_validate(rows, estimator, [demand_setting(estimator, p) for p in penalties])
    best = min(range(len(found)), key=lambda i: (found[i][1] is None, found[i][1] or 0.0, i))
    if path:
        estimator.fit(rows, demand_setting(estimator, penalties[best])).write().overwrite().save(path)
    return facts.sparkSession.createDataFrame(
        [(float(p), n, mse, i == best) for i, (p, (n, mse)) in enumerate(zip(penalties, found))],
        "reg_param double, n_scored bigint, mse double, chosen boolean")


def predict_demand(facts: DataFrame, past: DataFrame, path: str) -> DataFrame:
    """Hourly pickups of ``facts`` as the model saved at ``path`` predicts them, beside a ``baseline``.

    The baseline is the mean of ``past``, the rows that the model was fitted on, for the same zone and hour of day.
    Groups whose zone or hour the model doesn't know have no prediction.
    """
    model = PipelineModel.load(path)
    hours, zones = model.stages[0].labelsArray  # at most 24, and one for each zone
    known = F.col("hour_of_day").isin(*hours) & F.col("zone_level").isin(*zones)
    rows = demand_rows(facts)
    columns = ["month", "hour", "pickup_location_id", "station", "payment_type", "n_pickups_hour", "hour_of_day", "prediction"]
    scored = (model.transform(rows.where(known)).select(*columns)
              .unionByName(rows.where(~known).withColumn("prediction", F.lit(None).cast("double")).select(*columns)))
    usual = demand_rows(past).groupBy("pickup_location_id", "hour_of_day").agg(F.avg("n_pickups_hour").alias("baseline"))
    return scored.join(usual, ["pickup_location_id", "hour_of_day"], "left").select(*columns[:6], "prediction", "baseline")


LINEAR_FEATURES = ["total_amount_hour", "passenger_count_hour", "trip_distance_hour"]


def linear_fit_mse(facts: DataFrame, path: str) -> DataFrame:
    """No-intercept least squares of hourly pickups on the three means, saved, reloaded, scored."""
    rows = facts
    for c in LINEAR_FEATURES:
        rows = rows.where(F.col(c).isNotNull())
    rows = rows.withColumn("label", F.col("n_pickups_hour").cast("double"))
    data = VectorAssembler(inputCols=LINEAR_FEATURES, outputCol="features").transform(rows)
    lr = LinearRegression(featuresCol="features", labelCol="label", fitIntercept=False,
                          regParam=0.0, solver="normal", standardization=False)
    lr.fit(data).write().overwrite().save(path)
    model = LinearRegressionModel.load(path)
    mse = RegressionEvaluator(metricName="mse", labelCol="label").evaluate(model.transform(data))
    coef = model.coefficients.toArray().tolist()
    n_rows = data.count()
    spark = facts.sparkSession
    return spark.createDataFrame(
        [(float(coef[0]), float(coef[1]), float(coef[2]), float(mse), int(n_rows))],
        "coef_total_amount double, coef_passenger_count double, coef_trip_distance double, "
        "mse double, n_rows bigint")


def fit_labelled_rows(rows: DataFrame, path: str) -> DataFrame:
    """No-intercept least squares of ``label`` on the array ``features``; the saved model is reloaded and scores every row.

    Rows with a null label or feature, or with more or fewer features than most, can't be used and raise an error
    in the fit. Hand in a stored table or files, as ``rows`` is read several times.
    """
    data = rows.withColumn("vector", array_to_vector("features"))
    fit = LinearRegression(featuresCol="vector", labelCol="label", fitIntercept=False, regParam=0.0, solver="normal", standardization=False)
    fit.fit(data).write().overwrite().save(path)
    return LinearRegressionModel.load(path).transform(data).select("label", "features", "prediction")


# --- trend curves -----------------------------------------------------------------------------

def _standardised(df: DataFrame, by: list[str], x: str) -> DataFrame:
    stats = df.groupBy(*by).agg(F.avg(x).alias("__mu"), F.stddev_pop(x).alias("__sd"),
                                F.count_distinct(x).alias("__nx"))
    return (df.join(stats, by)
            .withColumn("__z", F.when(F.col("__sd") > 0, (F.col(x) - F.col("__mu")) / F.col("__sd"))
                        .otherwise(F.lit(0.0))))


def borough_trend(panel: DataFrame, zones: DataFrame) -> DataFrame:
    """Per borough, the least-squares cubic in log10(pickups) fitted to yearly complaints."""
    kept = zones.where(~F.col("excluded")).select("zone_id")
    rows = (panel.join(F.broadcast(kept), "zone_id", "left_semi")
            .where(F.col("borough").isNotNull() & F.col("n_complaints").isNotNull()
                   & (F.col("n_pickups") > 0))
            .withColumn("x", F.log10(F.col("n_pickups").cast("double")))
            .withColumn("y", F.col("n_complaints").cast("double")))
    rows = _standardised(rows, ["borough"], "x")
    z = F.col("__z")
    basis = [F.lit(1.0), z, z * z, z * z * z]
    coef = fit_grouped(rows, ["borough"], basis, F.col("y"))
    fitted = rows.join(coef, "borough")
    return fitted.select("year", "zone_id", "borough", "x",
                         F.when(F.col("__nx") >= 4, predict(F.col("coef"), basis)).alias("fitted"))


def _natural_spline_term(x, k1, k2, k3):
    """The one non-linear basis function of a natural cubic spline with knots k1 < k2 < k3."""
    def cube(v):
        return F.pow(F.greatest(v, F.lit(0.0)), 3)
    d1 = (cube(x - k1) - cube(x - k3)) / (k3 - k1)
    d2 = (cube(x - k2) - cube(x - k3)) / (k3 - k2)
    return d1 - d2


def rain_trend(panel: DataFrame) -> DataFrame:
    """Per borough and rain flag, a natural cubic spline in log10(pickups) (knots at the
    minimum, median and maximum) fitted to yearly complaints."""
    by = ["borough", "is_rainy"]
    rows = (panel.where(F.col("n_complaints").isNotNull() & (F.col("n_pickups") > 0))
            .withColumn("x", F.log10(F.col("n_pickups").cast("double")))
            .withColumn("y", F.col("n_complaints").cast("double")))
    knots = rows.groupBy(*by).agg(F.min("x").alias("__k1"), F.median("x").alias("__k2"),
                                  F.max("x").alias("__k3"), F.count_distinct("x").alias("__nx"))
    rows = rows.join(knots, by, "left")
    ok = (F.col("__nx") >= 3) & (F.col("__k2") > F.col("__k1")) & (F.col("__k2") < F.col("__k3"))
    scale = F.col("__k3") - F.col("__k1")
    u = F.when(ok, (F.col("x") - F.col("__k1")) / scale)
    u2 = F.when(ok, (F.col("__k2") - F.col("__k1")) / scale)
    basis = [F.lit(1.0), u, _natural_spline_term(u, F.lit(0.0), u2, F.lit(1.0))]
    coef = fit_grouped(rows.where(ok), by, basis, F.col("y"))
    fitted = rows.join(coef, by, "left")
    return fitted.select("year", "zone_id", "borough", "is_rainy", "x",
                         F.when(ok, predict(F.col("coef"), basis)).alias("fitted"))


# --- cross-validated comparison of feature sets -----------------------------------------------

DEMOGRAPHIC = ["population", "median_household_income", "share_households_no_car", "share_age_18_34"]
FEATURE_SETS = {"demographic": DEMOGRAPHIC, "trip": ["n_pickups"], "both": DEMOGRAPHIC + ["n_pickups"]}
N_FOLDS = 5


def feature_rows(panel: DataFrame, demographics: DataFrame) -> DataFrame:
    """Zone-years with complaints, pickups and the (de-duplicated, averaged) demographics."""
    demo = (demographics.distinct().groupBy("zone_id", "year")
            .agg(*[F.avg(c).alias(c) for c in DEMOGRAPHIC]))
    rows = panel.where(F.col("n_complaints").isNotNull()).join(demo, ["zone_id", "year"])
    for c in DEMOGRAPHIC + ["n_pickups"]:
        rows = rows.where(F.col(c).isNotNull())
    return (rows.withColumn("label", F.col("n_complaints").cast("double"))
            .withColumn("fold", F.pmod(F.col("zone_id"), F.lit(N_FOLDS))))


def compare_feature_sets(rows: DataFrame, sets: dict = FEATURE_SETS) -> DataFrame:
    """Cross-validated mean squared error of each feature set, folds by zone id.

    The moments of each fold are aggregated once; a fold's training moments are the total minus
    its own, so each of the ``sets x folds`` fits is a small solve.
    """
    results = []
    for name, cols in sets.items():
        feats = [F.lit(1.0)] + [F.col(c).cast("double") for c in cols]
        moments = rows.groupBy("fold").agg(*moment_aggs(feats, F.col("label")))
        p = len(feats)
        total = moments.agg(*[F.sum(F.get("xtx", k)).alias(f"t{k}") for k in range(p * p)],
                            *[F.sum(F.get("xty", k)).alias(f"u{k}") for k in range(p)])
        train = (moments.withColumn("__one", F.lit(1))
                 .join(F.broadcast(total.withColumn("__one", F.lit(1))), "__one")
                 .select("fold",
                         F.array(*[F.col(f"t{k}") - F.get("xtx", k) for k in range(p * p)]).alias("a"),
                         F.array(*[F.col(f"u{k}") - F.get("xty", k) for k in range(p)]).alias("b"))
                 .withColumn("coef", solve_normal_equations("a", "b")).select("fold", "coef"))
        scored = rows.join(F.broadcast(train), "fold")
        err = (F.col("label") - predict(F.col("coef"), feats)) ** 2
        results.append(scored.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(err).alias("mse"))
                       .select(F.lit(name).alias("feature_set"), "n_rows", "mse"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
