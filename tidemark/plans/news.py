"""Batch jobs over news messages, the labelled corpus and daily bars."""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import clean_tokens_sql
from tidemark.operators import bars, features, news, sentiment
from tidemark.operators.sizing import spread
from tidemark.sources.messages import read_labelled_news_csv
from tidemark.sources.tables import read_table, table_path
from tidemark.sources.workspace import run_dir, shared_dir
from tidemark.streaming.runner import read_parquet_or_empty


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "news_messages")


def news_poll_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per article, splitting values that hold a whole poll response."""
    return news.split_news_responses(_messages(spark, base_dir).select("msg_id", "value"))


def article_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest version of each article id."""
    rows = news.split_news_responses(_messages(spark, base_dir), keep=("msg_id", "received_at"))
    return news.latest_article_versions(rows)


def parsed_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed value parsed as one article (the batch form of the file ingest)."""
    return news.parse_articles(_messages(spark, base_dir).select("msg_id", "value"))


def clean_article_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summaries normalised for scoring."""
    return news.with_clean_summary(parsed_articles(spark, base_dir))


def _corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.labelled_corpus(read_table(spark, base_dir, "labelled_news"))


def labelled_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sentiment training corpus: row_id, text, label."""
    return _corpus(spark, base_dir)


def import_labelled_csv(spark: SparkSession, csv_path: str, base_dir: str, line_sep: str | None = None) -> DataFrame:
    """Store a labelled news CSV as the corpus table of ``base_dir``, from which the sentiment model is trained.

    Returns the training corpus: row_id, text and label of the records that have a label.
    """
    read_labelled_news_csv(spark, csv_path, line_sep=line_sep).write.parquet(table_path(base_dir, "labelled_news"))
    return _corpus(spark, base_dir)


def label_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment labels numbered in sorted order."""
    return features.label_encoding(_corpus(spark, base_dir))


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeatable stratified 80/20 split of the corpus."""
    return features.stratified_split(_corpus(spark, base_dir))


def corpus_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each corpus row."""
    return features.corpus_tokens(_corpus(spark, base_dir))


def vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 1,000 most frequent corpus terms."""
    return features.vocabulary(features.corpus_tokens(_corpus(spark, base_dir)))


def tfidf_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit-length smoothed TF-IDF weights of each corpus row over the vocabulary."""
    corpus = _corpus(spark, base_dir)
    terms = features.vocabulary(features.corpus_tokens(corpus)).orderBy("term_index").collect()
    return features.tfidf_weights(corpus, terms, corpus.count())


def train_sentiment_model(spark: SparkSession, base_dir: str, model_dir: str,
                          trees: int = sentiment.TREES, max_depth: int = sentiment.MAX_DEPTH, seed: int = sentiment.FOREST_SEED) -> DataFrame:
    """Fit the classifier on the training split, save it to ``model_dir`` with its
    label names, and return the test-split evaluation report."""
    corpus = _corpus(spark, base_dir)
    labels = [r["label"] for r in features.label_encoding(corpus).orderBy("label_index").collect()]
    parts = features.with_split(corpus)
    model = sentiment.fit_sentiment_model(parts.where("split = 'train'"), labels, trees=trees, max_depth=max_depth, seed=seed)
    sentiment.save_model(model, model_dir)
    index = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("label")) - 1
    test = parts.where("split = 'test'").repartition(spark.sparkContext.defaultParallelism, "row_id").withColumn("label_index", index)
    return sentiment.evaluation_report(sentiment.predict(model, test), labels)


def sentiment_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, evaluate on the held-out fifth, and save the sentiment model."""
    return train_sentiment_model(spark, base_dir, f"{run_dir(spark, 'sentiment-model')}/model")


def _table_fingerprint(spark: SparkSession, path: str) -> str:
    """Name, size and modification time of every file under ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(hpath, True)
    parts = []
    while files.hasNext():
        st = files.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return "|".join(sorted(parts))


def trained_model(spark: SparkSession, base_dir: str,
                  trees: int = sentiment.TREES, max_depth: int = sentiment.MAX_DEPTH, seed: int = sentiment.FOREST_SEED):
    """The sentiment model fitted on the labelled corpus under ``base_dir``.

    Models are kept under the shared folder. A record tells where the model is, keyed by
    the corpus files (name, size, modification time) and all settings that shape the model: scoring
    jobs load the saved model, and a corpus or a setting that changed is trained again.
    """
    settings = (trees, max_depth, seed, features.SPLIT_SEED, features.TEST_FRACTION,
                features.VOCABULARY_SIZE, clean_tokens_sql("text"))
    corpus = _table_fingerprint(spark, table_path(base_dir, "labelled_news"))
    key = hashlib.sha256(f"{corpus}|{settings}".encode()).hexdigest()[:20]
    record = f"{shared_dir(spark)}/tidemark/models/saved-{key}"
    saved = read_parquet_or_empty(spark, record, "model string").agg(F.min("model")).first()[0]
    if not saved:
        saved = f"{run_dir(spark, 'sentiment-model')}/model"
        train_sentiment_model(spark, base_dir, saved, trees, max_depth, seed).collect()
        # Jobs that train at the same time each add a record; later ones take the same of them.
        spark.createDataFrame([(saved,)], "model string").coalesce(1).write.mode("append").parquet(record)
    return sentiment.load_model(saved)


def score_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed article labelled by the saved sentiment model."""
    model = trained_model(spark, base_dir)
    articles = news.parse_articles(spread(_messages(spark, base_dir).select("msg_id", "value")))
    return sentiment.score(model, articles.select("msg_id", "summary"))


def _scored_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest version of each article with its label.

    The labels are stored and read back, as every later step of one plan would carry the forest along.
    """
    model = trained_model(spark, base_dir)
    latest = spread(article_dedup(spark, base_dir).select("id", "datetime", "related", "summary"))
    scored = sentiment.score(model, latest).drop("summary")
    path = f"{run_dir(spark, 'scored-articles')}/articles"
    scored.write.parquet(path)
    return spark.read.schema(scored.schema).parquet(path)


def sentiment_by_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per related symbol: article counts by sentiment and a net score."""
    return sentiment.sentiment_counts_by_symbol(news.related_symbols(_scored_articles(spark, base_dir)))


def news_price_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scored article beside the price move of its related stocks in the following hour."""
    return news.price_impact(news.related_symbols(_scored_articles(spark, base_dir)), read_table(spark, base_dir, "tick_history"))


def daily_bar_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed daily bars, one per symbol and date; invalid records are quarantined."""
    out = run_dir(spark, "daily-bars")
    classified = bars.classify_bar_records(read_table(spark, base_dir, "bar_messages")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bars.valid_bars(classified).write.parquet(f"{out}/bars")
        bars.quarantined_bars(classified).write.parquet(f"{out}/quarantine")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{out}/bars")


def bar_price_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated daily bars whose prices contradict each other."""
    classified = bars.classify_bar_records(read_table(spark, base_dir, "bar_messages"))
    return bars.bar_price_checks(bars.valid_bars(classified), read_table(spark, base_dir, "instruments"))


def news_volume_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles per publication hour and category, one version per article id."""
    return news.hourly_article_counts(article_dedup(spark, base_dir))
