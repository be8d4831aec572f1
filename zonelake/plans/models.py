"""Models over the case data: outcome risk, municipality profiles and growth curves.

* ``outcome_classifier`` learns the risk of death from what is known when a
  case is notified, with Spark ML's distributed logistic regression, and scores
  every case.
* ``municipality_profiles`` clusters municipalities with Spark ML's KMeans by
  incidence, fatality, age and the timing of their cases.
* ``growth_curves`` fits a logistic curve to each epidemic wave of each
  department. Spark reduces the cases to one row per department and week; only
  those short weekly series reach Python, one department per group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.functions.rules import age_band, department_name, lenient_date, lenient_int, monday_of
from zonelake.operators.latest import latest_delivery_per_case
from zonelake.operators.series import fill_gaps
from zonelake.plans.trusted import trusted_rows
from zonelake.schema import DECEASED, RECOVERED
from zonelake.session import lake_path, stored
from zonelake.sinks.writers import overwrite_parquet
from zonelake.sources.tables import raw_cases

CATEGORICAL = ["sexo", "nombre_departamento", "tipo_contagio", "unidad_medida_edad", "banda"]
METRICS_PATH = "refined/modelos/desenlace_metricas"
MODEL_PATH = "refined/modelos/desenlace_modelo"


# ------------------------------------------------------------- outcome classifier

def age_in_years(edad, unit) -> F.Column:
    return (F.when(edad.isNull() | (edad < 0), F.lit(None))
            .when(unit == F.lit("1"), edad.cast("double"))
            .when(unit == F.lit("2"), edad / F.lit(12.0))
            .when(unit == F.lit("3"), edad / F.lit(365.0)))


def _category(c: F.Column) -> F.Column:
    """A categorical feature value; missing or empty text is its own category."""
    return F.when(c.isNull() | (c == F.lit("")), F.lit("(sin dato)")).otherwise(c)


def outcome_examples(raw: DataFrame) -> DataFrame:
    """One example per case id at its latest delivery, with label, fold and the
    attributes known at notification (never status, location or outcome dates)."""
    latest = latest_delivery_per_case(raw.select(
        "id_caso", "llegada", "archivo", "fila", "recuperado", "edad", "unidad_medida_edad",
        "fecha_notificacion", "sexo", "nombre_departamento", "tipo_contagio"))
    edad = lenient_int("edad")
    years = age_in_years(edad, F.col("unidad_medida_edad"))
    notified = lenient_date("fecha_notificacion")
    label = (F.when(F.col("recuperado") == F.lit(DECEASED), F.lit(1))
             .when(F.col("recuperado") == F.lit(RECOVERED), F.lit(0)))
    # Test fold: all-digit ids whose value is a multiple of 5 (last digit 0 or 5).
    is_test = F.col("id_caso").rlike(r"^[0-9]+$") & F.substring("id_caso", -1, 1).isin("0", "5")
    return latest.select(
        "id_caso",
        F.when(is_test, F.lit("test")).otherwise(F.lit("train")).alias("fold"),
        label.cast("int").alias("label"),
        F.coalesce(years, F.lit(0.0)).alias("edad_anios"),
        years.isNull().cast("double").alias("edad_desconocida"),
        F.coalesce(F.months_between(notified, F.lit("2020-01-01")), F.lit(0.0)).alias("mes_notificacion"),
        notified.isNull().cast("double").alias("fecha_desconocida"),
        _category(F.col("sexo")).alias("sexo"),
        _category(department_name("nombre_departamento")).alias("nombre_departamento"),
        _category(F.col("tipo_contagio")).alias("tipo_contagio"),
        _category(F.col("unidad_medida_edad")).alias("unidad_medida_edad"),
        age_band(F.floor(years).cast("int")).alias("banda"))


def outcome_pipeline() -> Pipeline:
    """Index and one-hot encode the categories (one pass for all columns), then
    a logistic regression that standardises features internally."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["edad_anios", "edad_desconocida", "mes_notificacion", "fecha_desconocida"]
        + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.001)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


@dataclass(frozen=True)
class OutcomeModel:
    scores: DataFrame        # id_caso, fold, label, p_fallecido
    test_auc: float | None   # None when the test fold has no labelled case of each class
    test_rows: int
    test_deaths: int


def outcome_classifier(raw: DataFrame, model_path: str) -> OutcomeModel:
    """Train on the labelled train fold, score every case, evaluate on the test fold.

    The fitted pipeline is saved to ``model_path`` and scoring uses the saved
    copy: the in-memory model keeps a training summary tied to the session,
    which Spark cannot ship to executors once the session has used
    ``observe``. Without a labelled training case there is no model, and every
    case scores 0.5.
    """
    examples = stored(outcome_examples(raw))
    train = examples.where((F.col("fold") == "train") & F.col("label").isNotNull())
    if train.isEmpty():
        scored = examples.withColumn("p_fallecido", F.lit(0.5))
    else:
        outcome_pipeline().fit(train).write().overwrite().save(model_path)
        scored = PipelineModel.load(model_path).transform(examples).withColumn(
            "p_fallecido", vector_to_array("probability")[1])
    scores = stored(scored.select("id_caso", "fold", "label", "p_fallecido"))
    test = scores.where((F.col("fold") == "test") & F.col("label").isNotNull())
    counts = test.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("d")).first()
    n, d = int(counts["n"]), int(counts["d"] or 0)
    auc = None
    if 0 < d < n:
        auc = BinaryClassificationEvaluator(rawPredictionCol="p_fallecido", labelCol="label",
                                            metricName="areaUnderROC").evaluate(
            test.withColumn("label", F.col("label").cast("double")))
    return OutcomeModel(scores, auc, n, d)


def run_outcome_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and score; the test-fold AUC is written beside the refined zone."""
    result = outcome_classifier(raw_cases(spark, tables_dir), lake_path(spark, MODEL_PATH))
    metrics = spark.createDataFrame(
        [(result.test_auc, result.test_rows, result.test_deaths)],
        "auc_test double, filas_test bigint, fallecidos_test bigint")
    overwrite_parquet(metrics, lake_path(spark, METRICS_PATH))
    return result.scores


# ------------------------------------------------------------- municipality profiles

PROFILE_FEATURES = ["incidencia_100k", "letalidad", "edad_media", "share_early", "share_middle",
                    "share_late", "mes_pico"]


def municipality_features(trusted: DataFrame) -> DataFrame:
    """One row per matched municipality version with its epidemic profile.

    The three shares tell how much of its cases fall into the early, middle and
    late period; each period holds about a third of all dated cases.
    """
    matched = trusted.where(F.col("nombre_municipio_complementario").isNotNull())
    keys = ["codigo_dane_municipio", "nombre_municipio_complementario", "poblacion_total"]
    month_idx = (F.year("fecha_notificacion") - 2020) * 12 + F.month("fecha_notificacion")
    monthly = stored(matched.where(F.col("fecha_notificacion").isNotNull())
                     .groupBy(*keys, month_idx.alias("_m")).agg(F.count(F.lit(1)).alias("_n")))
    first, second = monthly.select(F.expr("percentile(_m, array(1/3D, 2/3D), _n)")).first()[0] or (0, 0)
    month = F.col("_m")
    periods = {"early": month <= first, "middle": (month > first) & (month <= second), "late": month > second}
    peak = monthly.groupBy(*keys).agg(
        F.max_by("_m", F.struct(F.col("_n"), -F.col("_m"))).alias("mes_pico"),
        *[F.sum(F.when(inside, F.col("_n")).otherwise(0)).alias(f"_{name}") for name, inside in periods.items()])
    dead = F.col("recuperado") == F.lit(DECEASED)
    closed = dead | (F.col("recuperado") == F.lit(RECOVERED))
    base = matched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("casos"),
        F.count(F.when(dead, 1)).alias("_dead"),
        F.count(F.when(closed, 1)).alias("_closed"),
        F.avg("edad").alias("edad_media"))
    j = base.join(peak, keys, "left")
    return j.select(
        *keys, "casos",
        F.when(F.col("poblacion_total") > 0,
               F.col("casos") * F.lit(100000.0) / F.col("poblacion_total")).alias("incidencia_100k"),
        F.when(F.col("_closed") > 0, F.col("_dead") / F.col("_closed")).alias("letalidad"),
        "edad_media",
        *[(F.coalesce(f"_{name}", F.lit(0)) / F.col("casos")).alias(f"share_{name}") for name in periods], "mes_pico")


def municipality_profiles(trusted: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """KMeans clusters of municipality profiles (features standardised); no rows without a matched case."""
    feats = stored(municipality_features(trusted))
    filled = feats.na.fill(0.0, subset=PROFILE_FEATURES).na.fill(0, subset=["mes_pico"])
    if filled.isEmpty():
        return filled.withColumn("cluster", F.lit(0))
    assembler = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(filled)
    return model.transform(filled).select(
        "codigo_dane_municipio", "nombre_municipio_complementario", "poblacion_total", "casos",
        *PROFILE_FEATURES, "cluster")


def run_municipality_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KMeans clusters of matched municipalities by epidemic profile."""
    return municipality_profiles(trusted_rows(spark, tables_dir))


# ------------------------------------------------------------- growth curves

GROWTH_SCHEMA = ("nombre_departamento string, ola int, inicio date, fin date, semanas int, "
                 "casos_ola bigint, tasa_crecimiento double, punto_medio date, tamano_final double, "
                 "error_rmse double")


def weekly_cases(trusted: DataFrame) -> DataFrame:
    """Cases per department and week (Mondays), empty weeks as 0."""
    weekly = (trusted.where(F.col("fecha_notificacion").isNotNull())
              .groupBy("nombre_departamento", monday_of("fecha_notificacion").alias("semana"))
              .agg(F.count(F.lit(1)).alias("casos")))
    return fill_gaps(weekly, "nombre_departamento", "semana", ["casos"], step_days=7)


def growth_curves(trusted: DataFrame) -> DataFrame:
    """Per department and wave: logistic growth rate (per week), midpoint and final size.

    Waves are split at troughs of the three-week smoothed series that fall
    below half of the wave's peak so far and are followed by a rise to more
    than one and a half times the trough. Each wave's cumulative cases are
    fitted by least squares to K / (1 + exp(-r (t - t0))), with K solved in
    closed form over a grid of (r, t0).
    """
    def fit_department(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("semana")
        y = pdf["casos"].to_numpy(dtype=float)
        weeks = pd.to_datetime(pdf["semana"]).to_numpy()
        smooth = pd.Series(y).rolling(3, center=True, min_periods=1).mean().to_numpy()
        cuts, start, peak = [], 0, 0.0
        for t in range(1, len(y) - 1):
            peak = max(peak, smooth[t])
            trough = smooth[t] <= smooth[t - 1] and smooth[t] <= smooth[t + 1]
            if trough and smooth[t] < 0.5 * peak and smooth[t + 1:].max() > 1.5 * max(smooth[t], 1.0):
                if t - start >= 3:
                    cuts.append(t)
                    start, peak = t, 0.0
        bounds = [0, *cuts, len(y)]
        rates = np.exp(np.linspace(np.log(0.02), np.log(3.0), 60))
        out = []
        for wave, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), start=1):
            seg = y[a:b]
            cum = np.cumsum(seg)
            t = np.arange(len(seg), dtype=float)
            best = (np.inf, np.nan, np.nan, np.nan)
            if cum[-1] > 0 and len(seg) >= 2:
                mids = np.linspace(0.0, max(len(seg) - 1.0, 1.0), 60)
                f = 1.0 / (1.0 + np.exp(-rates[:, None, None] * (t[None, None, :] - mids[None, :, None])))
                k = (f * cum).sum(axis=2) / np.maximum((f * f).sum(axis=2), 1e-12)
                sse = ((k[:, :, None] * f - cum) ** 2).sum(axis=2)
                i, j = np.unravel_index(np.argmin(sse), sse.shape)
                best = (sse[i, j], rates[i], mids[j], k[i, j])
            sse, r, t0, size = best
            start_week = weeks[a]
            mid = (start_week + np.timedelta64(int(round(t0 * 7)), "D")) if np.isfinite(t0) else None
            out.append({
                "nombre_departamento": pdf["nombre_departamento"].iloc[0], "ola": wave,
                "inicio": pd.Timestamp(start_week).date(), "fin": pd.Timestamp(weeks[b - 1]).date(),
                "semanas": int(b - a), "casos_ola": int(seg.sum()),
                "tasa_crecimiento": float(r) if np.isfinite(r) else None,
                "punto_medio": pd.Timestamp(mid).date() if mid is not None else None,
                "tamano_final": float(size) if np.isfinite(size) else None,
                "error_rmse": float(np.sqrt(sse / len(seg))) if np.isfinite(sse) else None})
        return pd.DataFrame(out, columns=[c.split()[0] for c in GROWTH_SCHEMA.split(", ")])

    return weekly_cases(trusted).groupBy("nombre_departamento").applyInPandas(fit_department, GROWTH_SCHEMA)


def run_growth_curve_fit_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic growth rate, midpoint and final size per department and wave."""
    return growth_curves(trusted_rows(spark, tables_dir))
