"""Predictive models over the star, trained and scored with Spark ML.

Features are known at booking time: customer zone, supplier category,
operator tier, and the hour, weekday and month of the request. They are
one-hot encoded (NULL is a category of its own) and the models fit by
distributed optimisation, so training data is never gathered on one
machine. Every step of a fit reads its rows again, so they are written once first. Unregularised models with an intercept reproduce the mean of the
target on their training rows, which keeps the scores calibrated.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servstar.session import materialise, scratch_folder
from servstar.functions.time import micros_between
from servstar.operators.checks import VALID_STATUSES
from servstar.operators.kpis import has_valid_minutes

BOOKING_FEATURES = ["zona", "categoria_servizio", "tipo_attivita", "ora", "giorno_settimana", "mese"]
_MISSING = "(nessuno)"


def _categorical(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select("*", *[F.coalesce(F.col(c).cast("string"), F.lit(_MISSING)).alias(f"_{c}")
                            for c in columns])


def _encoder(columns: list[str]) -> list:
    indexed = [f"_{c}_i" for c in columns]
    onehot = [f"_{c}_v" for c in columns]
    return [StringIndexer(inputCols=[f"_{c}" for c in columns], outputCols=indexed,
                          handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=onehot, dropLast=True),
            VectorAssembler(inputCols=onehot, outputCol="features")]


def _booking_rows(rows: DataFrame) -> DataFrame:
    """The training rows as written once: request, label and booking features."""
    kept = _categorical(rows, BOOKING_FEATURES).select("richiesta_id", "label", *[f"_{c}" for c in BOOKING_FEATURES])
    return materialise(kept, scratch_folder(rows.sparkSession, "model"))


def cancellation_training_rows(star: DataFrame) -> DataFrame:
    """Requests with a known status and time, labelled 1 when cancelled."""
    rows = star.where(F.col("stato").isin(VALID_STATUSES) & F.col("tempo_id").isNotNull())
    return rows.withColumn("label", (F.col("stato") == "Annullata").cast("double"))


def cancellation_model(star: DataFrame) -> DataFrame:
    """Probability that each request ends cancelled, from booking-time attributes."""
    rows = _booking_rows(cancellation_training_rows(star))
    encoder = Pipeline(stages=_encoder(BOOKING_FEATURES)).fit(rows)
    # Requests alike in label and all features are one weighted row, whatever their number; counted once for all passes.
    alike = materialise(rows.groupBy("label", *[f"_{c}" for c in BOOKING_FEATURES]).agg(
        F.count(F.lit(1)).cast("double").alias("_n")), scratch_folder(rows.sparkSession, "model"))
    model = LogisticRegression(regParam=0.0, maxIter=100, tol=1e-8, standardization=False, weightCol="_n").fit(
        encoder.transform(alike))
    scored = model.transform(encoder.transform(rows))
    return scored.select("richiesta_id",
                         vector_to_array("probability")[1].alias("probabilita_annullamento"))


def service_time_training_rows(star: DataFrame) -> DataFrame:
    """Completed requests with a usable duration and a known time; target = minutes."""
    return (star.where(has_valid_minutes() & F.col("tempo_id").isNotNull())
            .withColumn("label", F.col("tempo_erogazione_minuti")))


def service_time_model(star: DataFrame) -> DataFrame:
    """Expected service minutes of each completed request, by least squares."""
    rows = _booking_rows(service_time_training_rows(star))
    model = Pipeline(stages=_encoder(BOOKING_FEATURES) + [
        LinearRegression(regParam=0.0, solver="normal")]).fit(rows)
    return model.transform(rows).select("richiesta_id", F.col("prediction").alias("minuti_previsti"))


def customer_segments_kmeans(customer_values: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Four value segments of customers by k-means on log request count and log revenue.

    Spark ML's k-means finds the centroids; further rounds run until no
    customer changes segment, so each centroid is the mean of its members. A
    segment that loses all members restarts at the customer farthest from its
    centroid. Only the k centroids travel to the driver.
    """
    feats = materialise(customer_values.select(
        "cliente_id", F.log1p(F.col("richieste")).alias("x1"),
        F.log1p(F.greatest(F.col("incasso"), F.lit(0.0))).alias("x2")),
        scratch_folder(customer_values.sparkSession, "segments"))
    vec = VectorAssembler(inputCols=["x1", "x2"], outputCol="features").transform(feats)
    centers = [list(c) for c in KMeans(k=k, seed=seed, maxIter=100, tol=0.0).fit(vec).clusterCenters()]
    centers += [centers[0]] * (k - len(centers))
    while True:
        assigned = _assign(feats, centers)
        means = {r.segmento: [r.c1, r.c2] for r in assigned.groupBy("segmento").agg(
            F.avg("x1").alias("c1"), F.avg("x2").alias("c2")).collect()}
        updated = [means.get(i, centers[i]) for i in range(k)]
        empty = next((i for i in range(k) if i not in means), None)
        if empty is not None:
            apart = F.least(*[(F.col("x1") - c[0]) ** 2 + (F.col("x2") - c[1]) ** 2 for c in means.values()] * 2)
            far = feats.select("x1", "x2", apart.alias("d")).orderBy(F.desc("d"), "x1", "x2").first()
            if far is not None and far.d > 1e-12:
                updated[empty] = [far.x1, far.x2]
        moved = _assign(assigned.withColumnRenamed("segmento", "_before"), updated).where("segmento <> _before")
        centers = updated
        if moved.isEmpty():
            break
    assigned = _assign(feats, centers)
    c1 = F.element_at(F.array(*[F.lit(c[0]) for c in centers]), F.col("segmento") + 1)
    c2 = F.element_at(F.array(*[F.lit(c[1]) for c in centers]), F.col("segmento") + 1)
    return assigned.select("cliente_id", F.col("segmento").cast("int"), c1.alias("c1"), c2.alias("c2"))


def _assign(feats: DataFrame, centers: list[list[float]]) -> DataFrame:
    dists = [(F.col("x1") - c[0]) ** 2 + (F.col("x2") - c[1]) ** 2 for c in centers]
    best = F.least(*dists)
    seg = None
    for i, d in enumerate(dists):
        seg = F.when(d == best, F.lit(i)) if seg is None else seg.when(d == best, F.lit(i))
    return feats.withColumn("segmento", seg)


def _history_features(timed: DataFrame, until) -> DataFrame:
    past = timed.where(F.col("istante") <= until)
    per = past.groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("richieste"),
        F.count(F.when(F.col("stato") == "Completata", F.lit(1))).alias("completate"),
        F.count(F.when(F.col("stato") == "Annullata", F.lit(1))).alias("annullate"),
        F.sum(F.when(F.col("stato") == "Completata", F.col("importo"))).alias("incasso"),
        F.min("istante").alias("prima"), F.max("istante").alias("ultima"))
    days = lambda a, b: micros_between(a, b) / F.lit(86_400_000_000.0)
    return per.select(
        "cliente_id", "richieste",
        days(F.col("ultima"), until).alias("giorni_dall_ultima"),
        days(F.col("prima"), until).alias("giorni_di_storia"),
        F.log1p("richieste").alias("f_freq"),
        F.log1p(days(F.col("ultima"), until)).alias("f_recency"),
        F.log1p(days(F.col("prima"), until)).alias("f_tenure"),
        F.log1p(F.greatest(F.coalesce("incasso", F.lit(0.0)), F.lit(0.0))).alias("f_value"),
        (F.col("annullate") / F.col("richieste")).alias("f_cancel"))


_CHURN_FEATURES = ["f_freq", "f_recency", "f_tenure", "f_value", "f_cancel"]


def churn_model(facts: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Chance that each customer makes no further request within ``horizon_days``.

    Training looks back from ``horizon_days`` before the latest request:
    customers seen by then are labelled by whether they requested again
    before the end of the data. The fitted logistic model then scores every
    customer's full history as of the latest request.
    """
    timed = materialise(facts.where(F.col("cliente_id").isNotNull() & F.col("istante").isNotNull()).select(
        "cliente_id", "istante", "stato", "importo"), scratch_folder(facts.sparkSession, "churn"))
    end = timed.select(F.max("istante")).scalar()
    cutoff = end - F.make_dt_interval(F.lit(horizon_days))
    train = _history_features(timed, cutoff)
    came_back = (timed.where(F.col("istante") > cutoff).select("cliente_id").distinct()
                 .withColumn("_back", F.lit(True)))
    train = train.join(came_back, "cliente_id", "left").withColumn(
        "label", F.when(F.col("_back"), 0.0).otherwise(1.0))
    assembler = VectorAssembler(inputCols=_CHURN_FEATURES, outputCol="features")
    model = LogisticRegression(regParam=0.001, maxIter=100).fit(assembler.transform(train))
    scored = model.transform(assembler.transform(_history_features(timed, end)))
    p = vector_to_array("probability")[1]
    return scored.select("cliente_id", "richieste", "giorni_dall_ultima",
                         p.alias("probabilita_abbandono"), (p >= 0.5).alias("previsto_abbandono"))


def daily_demand_forecast(daily: DataFrame, horizon_days: int = 28, weeks: int = 8,
                          max_trend: float = 2.0) -> DataFrame:
    """Daily request counts per zone for the ``horizon_days`` after the last observed day.

    ``daily`` holds (zona, giorno_data, richieste). Each forecast day gets
    the zone's mean count on the same weekday over the last ``weeks``
    weeks (days without requests count as zero), scaled by the zone's
    recent trend (last four weeks against the four before), which may at most
    multiply or divide the mean by ``max_trend``. Every zone ever seen has a
    forecast; it is zero where the last ``weeks`` weeks had no requests.
    """
    daily = materialise(daily, scratch_folder(daily.sparkSession, "demand"))
    last = daily.select(F.max("giorno_data")).scalar()
    window_start = F.date_sub(last, weeks * 7 - 1)
    recent = daily.where(F.col("giorno_data") >= window_start)
    dow = F.dayofweek("giorno_data")
    per_dow = recent.groupBy("zona", dow.alias("_dow")).agg(
        (F.sum("richieste") / F.lit(float(weeks))).alias("_mean"))
    recent4 = F.sum(F.when(F.col("giorno_data") > F.date_sub(last, 28), F.col("richieste")))
    prior4 = F.sum(F.when((F.col("giorno_data") <= F.date_sub(last, 28))
                          & (F.col("giorno_data") > F.date_sub(last, 56)), F.col("richieste")))
    trend = recent.groupBy("zona").agg(
        F.coalesce(F.least(F.greatest(recent4 / prior4, F.lit(1 / max_trend)), F.lit(max_trend)),
                   F.lit(1.0)).alias("_trend"))
    zones = daily.select("zona").distinct()
    days = zones.select("zona", F.explode(F.sequence(F.date_add(last, 1),
                                                     F.date_add(last, horizon_days))).alias("giorno_data"))
    per_dow = per_dow.withColumnRenamed("zona", "_z1")
    trend = trend.withColumnRenamed("zona", "_z2")
    keyed = days.withColumn("_dow", F.dayofweek("giorno_data"))
    out = (keyed.join(per_dow, keyed["zona"].eqNullSafe(per_dow["_z1"])
                      & (keyed["_dow"] == per_dow["_dow"]), "left")
           .join(trend, keyed["zona"].eqNullSafe(trend["_z2"]), "left"))
    return out.select(keyed["zona"], "giorno_data",
                      (F.coalesce(F.col("_mean"), F.lit(0.0)) * F.coalesce(F.col("_trend"), F.lit(1.0))).alias("richieste_previste"))


def daily_requests_by_zone(star: DataFrame) -> DataFrame:
    """Requests per (customer zone, request date) from the star."""
    from servstar.functions.time import key_date
    return (star.where(F.col("tempo_id").isNotNull())
            .groupBy("zona", key_date(F.col("tempo_id")).alias("giorno_data"))
            .agg(F.count(F.lit(1)).alias("richieste")))
