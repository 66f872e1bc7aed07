"""Score documents by two classifiers that teach each other.

One classifier sees a document's words, the other its metadata: language,
source, length and layout.  In each round both label all unlabelled documents, and
a sample of what one is sure of becomes training data for the other.  At the end their scores are weighed against each other on labelled documents held back
for that, which also makes the combined score a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopwatch.config import staged

#: Labelled documents that a view learns from at most, and those of each label that the other view adds.
LABELLED_ROWS, TAUGHT_ROWS = 20_000, 2_000
ROUNDS = 2
#: A view passes on a label from the least of these probabilities on at which this share proves right.
PROBABILITIES, TRUSTED = (0.8, 0.9, 0.95, 0.98, 0.99), 0.95
#: Weight of a label that was passed on.
TAUGHT_WEIGHT = 0.25
METADATA_FEATURES = 1 << 8
#: Words that the first view knows: at most so many, each in so many training documents at least, and with
#: a difference between good and other documents of so many standard errors.
MOST_WORDS, LEAST_DOCUMENTS, LEAST_DIFFERENCE = 2000, 5, 3.0
#: The training rows are few by the limits above; more tasks would only add overhead.
TRAINING_TASKS = 6
VIEWS = ("word_features", "metadata_features")


@dataclass
class QualityModel:
    """A classifier per view, and one that weighs their scores."""

    words: CountVectorizerModel
    views: dict[str, LogisticRegressionModel]
    combined: LogisticRegressionModel

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability that a document is fit for training."""
        scored = _margins(self.words.transform(_features(docs, text_col)), self.views)
        return _probability(self.combined, scored, "margins", "score").drop("words", *VIEWS, "margins")


def _features(docs: DataFrame, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    length = F.length(text)

    def rate(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) * 100 / (length + 100)

    traits = {"_length": F.log1p(length.cast("double")), "_lines": rate(r"\n"), "_shouted": rate(r"\p{Lu}{2,}"),
              "_symbols": rate(r"[^\p{L}\p{N}\s.,]+"), "_digits": rate("[0-9]+"),
              "_lang": F.coalesce(F.col("lang").cast("string"), F.lit("")),
              "_source": F.coalesce(F.col("source").cast("string"), F.lit(""))}
    # The words that differ, and how much of the text repeats them.
    docs = docs.withColumn("_all", F.split(F.lower(text), r"[^\p{L}\p{N}]+")).withColumn("words", F.array_distinct("_all"))
    traits["_repeated"] = F.log(F.size("_all") / F.size("words"))
    traits["_repeated_short"] = F.col("_repeated") / (1 + F.log1p(F.size("_all").cast("double")))
    out = docs.withColumns({k: v for k, v in traits.items() if k != "_repeated_short"})
    out = out.withColumn("_repeated_short", traits["_repeated_short"])
    out = FeatureHasher(numFeatures=METADATA_FEATURES, inputCols=list(traits), outputCol=VIEWS[1]).transform(out)
    return out.drop("_all", *traits)


def _fit(rows: DataFrame, features: str) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=features, labelCol="label", weightCol="weight", regParam=0.001, tol=1e-4,
                              maxIter=50).fit(rows.select(features, "label", "weight").coalesce(TRAINING_TASKS))


def _telling_words(taught: DataFrame) -> CountVectorizerModel:
    """The words that are more common in good documents than in others, or less."""
    good, bad = taught.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    counts = (taught.select("label", F.explode("words").alias("word")).groupBy("word")
              .agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"))
              .filter(F.col("good") + F.col("bad") >= LEAST_DOCUMENTS))
    share = (F.col("good") + F.col("bad") + 1) / (good + bad + 2)
    error = F.sqrt(share * (1 - share) * (1 / max(good, 1) + 1 / max(bad, 1)))
    difference = F.abs(F.col("good") / max(good, 1) - F.col("bad") / max(bad, 1)) / error
    telling = (counts.withColumn("difference", difference).filter(F.col("difference") >= LEAST_DIFFERENCE)
               .orderBy(F.desc("difference"), "word").limit(MOST_WORDS).collect())
    # The model needs a word to know, if none tells anything.
    return CountVectorizerModel.from_vocabulary([r["word"] for r in telling] or [""], inputCol="words",
                                                outputCol=VIEWS[0]).setBinary(True)


def _trusted(model: LogisticRegressionModel, view: str, tests: DataFrame) -> dict[float, float]:
    """For each label that ``model`` can be trusted with, the probability from which on it is."""
    p = _probability(model, tests, view, "p").select("label", "p")
    out = {}
    for label in (1.0, 0.0):
        said = F.col("p") if label else 1 - F.col("p")
        shares = p.agg(*[F.avg(F.when(said >= least, (F.col("label") == label).cast("double"))).alias(str(k))
                         for k, least in enumerate(PROBABILITIES)]).first()
        good = [least for least, share in zip(PROBABILITIES, shares, strict=True) if share is not None and share >= TRUSTED]
        if good:
            out[label] = good[0]
    return out


def _lessons(views: dict[str, LogisticRegressionModel], docs: DataFrame, labelled: DataFrame, tests: DataFrame,
             words: CountVectorizerModel, id_col: str, text_col: str, salt: int) -> dict[str, DataFrame]:
    """By view, documents with labels that the other view is sure of.

    Both views label every document in one pass, which keeps an id and two labels.
    The lessons are a sample of these, so that views are fitted on a bounded number.
    """
    said = words.transform(_features(docs, text_col))
    for view, model in views.items():
        least = _trusted(model, view, tests)
        said = _probability(model, said, view, f"p_{view}").withColumn(f"says_{view}", F.coalesce(
            F.when(F.col(f"p_{view}") >= least.get(1.0, 2), 1.0), F.when(1 - F.col(f"p_{view}") >= least.get(0.0, 2), 0.0)))
    # Labelled documents are left out only here, where no texts have to be moved for it.
    said = staged(said.select(id_col, *(f"says_{view}" for view in views)).join(labelled, id_col, "left_anti"), "labels-by-view")
    order = F.xxhash64(id_col, F.lit(f"lesson {salt}"))
    picked = None
    for view, other in (VIEWS, VIEWS[::-1]):
        for label in (1.0, 0.0):
            some = (said.filter(F.col(f"says_{view}") == label).orderBy(order).limit(TAUGHT_ROWS)
                    .select(id_col, F.lit(other).alias("learner"), F.lit(label).alias("label")))
            picked = some if picked is None else picked.unionByName(some)
    # At most TAUGHT_ROWS rows for each view and label.
    rows = docs.join(F.broadcast(picked), id_col)
    taught = staged(words.transform(_features(rows, text_col)).select("learner", "label", *VIEWS)
                    .withColumn("weight", F.lit(TAUGHT_WEIGHT)), "lessons")
    return {view: taught.filter(F.col("learner") == view).drop("learner") for view in VIEWS}


def _probability(model: LogisticRegressionModel, rows: DataFrame, features: str, name: str) -> DataFrame:
    model = model.copy().setFeaturesCol(features).setProbabilityCol("_p").setRawPredictionCol("").setPredictionCol("")
    return model.transform(rows).withColumn(name, vector_to_array("_p")[1]).drop("_p")


def _margins(rows: DataFrame, views: dict[str, LogisticRegressionModel]) -> DataFrame:
    """Add ``margins``: the log odds that each view gives."""
    for place, (view, model) in enumerate(views.items()):
        rows = _probability(model, rows, view, f"_p{place}")
        p = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.col(f"_p{place}")))
        rows = rows.withColumn(f"_m{place}", F.log(p / (1 - p)))
    names = [f"_m{place}" for place in range(len(views))]
    return (VectorAssembler(inputCols=names, outputCol="margins").transform(rows)
            .drop(*names, *(f"_p{place}" for place in range(len(views)))))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> QualityModel | None:
    """Fit the two views and their combination; None if no document is labelled.

    ``labels`` has the id and ``label``: 1.0 for documents fit for training and
    0.0 for others; null labels are left out.  Of more than ``LABELLED_ROWS`` some
    are picked by a hash of the id.  The views label all other documents.
    """
    order = F.xxhash64(id_col, F.lit("training"))
    picked = labels.filter(F.col("label").isNotNull() & F.col(id_col).isNotNull()).orderBy(order).limit(LABELLED_ROWS)
    texts = docs.select(id_col, text_col, "lang", "source")
    rows = texts.join(F.broadcast(picked.select(id_col, F.col("label").cast("double"))), id_col)
    known = staged(_features(rows, text_col).select(id_col, "label", "words", VIEWS[1]), "training-words")
    held_back = F.pmod(F.xxhash64(id_col, F.lit("held back")), F.lit(4)) == 0
    if known.filter(held_back).isEmpty() or known.filter(~held_back).isEmpty():
        return None
    words = _telling_words(known.filter(~held_back))
    known = staged(words.transform(known).drop("words").withColumn("weight", F.lit(1.0)), "training-rows")
    taught, combining = known.filter(~held_back), known.filter(held_back)
    views = {view: _fit(taught, view) for view in VIEWS}
    labelled = labels.filter(F.col("label").isNotNull()).select(id_col)
    for salt in range(ROUNDS):
        lessons = _lessons(views, texts, labelled, combining, words, id_col, text_col, salt)
        views = {view: _fit(taught.select("label", "weight", *VIEWS).unionByName(lessons[view]), view) for view in VIEWS}
    return QualityModel(words, views, _fit(_margins(combining, views), "margins"))


def fit_for_training(labels: DataFrame) -> DataFrame:
    """Labels as 1.0 for good and harmless documents and 0.0 for others."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.select("doc_id", good.cast("double").alias("label"))


def score_quality(docs: DataFrame, labels: DataFrame, least_score: float = 0.5, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` and ``accepted`` (a score of ``least_score`` or more).

    ``docs`` needs ``lang`` and ``source``; null counts as a value of its own, and
    null text as empty.  Without labelled documents there is no score and all are
    accepted.  Columns of the added names are replaced.
    """
    docs = docs.drop("score", "accepted")
    model = train(docs, labels, id_col, text_col)
    if model is None:
        return docs.withColumns({"score": F.lit(None).cast("double"), "accepted": F.lit(True)})
    return model.score(docs, text_col).withColumn("accepted", F.col("score") >= least_score)
