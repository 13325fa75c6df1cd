"""Part-of-speech tagging as Spark joins.

A tagger here is a table, not an object in memory: ``(kind, key, tag, n)``
rows giving the most frequent Penn Treebank tag of each context seen in
hand-tagged text. Training is a grouped count; tagging is a chain of left
joins from the most specific context to the least specific one, with
shape-and-suffix rules for words never seen. Neighbouring tokens come from
shifted copies of the per-row token array, so no window shuffle is needed.

Context kinds, most specific first (w = lower-case word, p/n = previous/next):
``pwn``, ``pw``, ``wn``, ``w``, and ``sfx`` (word shape plus last three letters).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistle.operators.text import BROADCAST_MAX_ROWS
from epistle.session import shared_dir

KINDS = ["pwn", "pw", "wn", "w", "sfx"]
START, END = "<s>", "</s>"
SENTENCE_ENDS = [".", "!", "?"]
SEP = "\u0001"

# Penn Treebank tags of punctuation tokens.
PUNCTUATION_TAGS = {".": ".", "!": ".", "?": ".", ",": ",", ":": ":", ";": ":", "-": ":",
                    "--": ":", "...": ":", "(": "(", ")": ")", "[": "(", "]": ")", "{": "(",
                    "}": ")", "$": "$", "#": "#", "\"": "''", "'": "''", "`": "``", "``": "``",
                    "''": "''"}

# Closed-class English words and common verbs with their usual Penn Treebank tag,
# for tagging text when no hand-tagged training corpus is available.
DEFAULT_LEXICON = [
    ("a", "DT"), ("an", "DT"), ("the", "DT"), ("this", "DT"), ("that", "DT"), ("these", "DT"),
    ("those", "DT"), ("each", "DT"), ("every", "DT"), ("some", "DT"), ("any", "DT"), ("no", "DT"),
    ("another", "DT"), ("all", "DT"), ("both", "DT"), ("either", "DT"), ("neither", "DT"),
    ("i", "PRP"), ("you", "PRP"), ("he", "PRP"), ("she", "PRP"), ("it", "PRP"), ("we", "PRP"),
    ("they", "PRP"), ("me", "PRP"), ("him", "PRP"), ("us", "PRP"), ("them", "PRP"),
    ("my", "PRP$"), ("your", "PRP$"), ("his", "PRP$"), ("her", "PRP$"), ("its", "PRP$"),
    ("our", "PRP$"), ("their", "PRP$"),
    ("of", "IN"), ("in", "IN"), ("on", "IN"), ("at", "IN"), ("by", "IN"), ("for", "IN"),
    ("with", "IN"), ("from", "IN"), ("about", "IN"), ("into", "IN"), ("over", "IN"),
    ("under", "IN"), ("after", "IN"), ("before", "IN"), ("between", "IN"), ("through", "IN"),
    ("during", "IN"), ("without", "IN"), ("within", "IN"), ("per", "IN"), ("if", "IN"),
    ("because", "IN"), ("than", "IN"), ("as", "IN"), ("since", "IN"), ("until", "IN"),
    ("while", "IN"), ("although", "IN"), ("whether", "IN"), ("upon", "IN"), ("against", "IN"),
    ("and", "CC"), ("or", "CC"), ("but", "CC"), ("nor", "CC"), ("yet", "CC"),
    ("to", "TO"),
    ("can", "MD"), ("could", "MD"), ("may", "MD"), ("might", "MD"), ("must", "MD"),
    ("shall", "MD"), ("should", "MD"), ("will", "MD"), ("would", "MD"), ("'ll", "MD"),
    ("is", "VBZ"), ("has", "VBZ"), ("does", "VBZ"), ("'s", "POS"),
    ("are", "VBP"), ("am", "VBP"), ("have", "VBP"), ("do", "VBP"), ("'re", "VBP"), ("'ve", "VBP"),
    ("'m", "VBP"),
    ("was", "VBD"), ("were", "VBD"), ("had", "VBD"), ("did", "VBD"), ("'d", "MD"),
    ("be", "VB"), ("been", "VBN"), ("being", "VBG"),
    ("not", "RB"), ("n't", "RB"), ("very", "RB"), ("also", "RB"), ("just", "RB"), ("only", "RB"),
    ("now", "RB"), ("then", "RB"), ("here", "RB"), ("there", "EX"), ("too", "RB"), ("again", "RB"),
    ("soon", "RB"), ("still", "RB"), ("already", "RB"), ("always", "RB"), ("never", "RB"),
    ("who", "WP"), ("what", "WP"), ("which", "WDT"), ("whom", "WP"), ("whose", "WP$"),
    ("when", "WRB"), ("where", "WRB"), ("why", "WRB"), ("how", "WRB"),
    ("more", "JJR"), ("most", "JJS"), ("less", "JJR"), ("least", "JJS"),
    ("new", "JJ"), ("good", "JJ"), ("other", "JJ"), ("last", "JJ"), ("next", "JJ"), ("same", "JJ"),
    ("first", "JJ"), ("many", "JJ"), ("much", "JJ"), ("few", "JJ"), ("several", "JJ"),
    ("please", "VB"), ("thanks", "NNS"), ("yes", "UH"), ("hi", "UH"), ("hello", "UH"), ("ok", "UH"),
    ("meeting", "NN"), ("morning", "NN"), ("evening", "NN"), ("thing", "NN"), ("nothing", "NN"),
    ("something", "NN"), ("anything", "NN"), ("everything", "NN"), ("building", "NN"),
]

MODALS_AND_TO = ["can", "could", "may", "might", "must", "shall", "should", "will", "would", "to"]


def token_contexts(df: DataFrame, id_cols: list[str], tokens: str = "tokens",
                   tags: str | None = None) -> DataFrame:
    """One row per token with its neighbours: ``ids..., pos, token, w, p, n[, tag]``.

    Neighbours are read from the same array (shifted by one), inside the row.
    """
    arr = F.col(tokens)
    size = F.size(arr)

    def ctx(t, i):
        # A token after . ! or ? starts a sentence, like the first token.
        prev = F.get(arr, i - 1)
        p = F.when(prev.isNull() | prev.isin(*SENTENCE_ENDS), F.lit(START)).otherwise(F.lower(prev))
        fields = [i.cast("int").alias("pos"), t.alias("token"), F.lower(t).alias("w"), p.alias("p"),
                  F.when(i + 1 < size, F.lower(F.get(arr, i + 1))).otherwise(F.lit(END)).alias("n")]
        if tags:
            fields.append(F.get(F.col(tags), i).alias("tag"))
        return F.struct(*fields)

    rows = df.select(*id_cols, F.explode(F.transform(arr, ctx)).alias("_c"))
    cols = ["pos", "token", "w", "p", "n"] + (["tag"] if tags else [])
    return rows.select(*id_cols, *[F.col("_c")[c].alias(c) for c in cols])


def _shape(token: Column, prev: Column) -> Column:
    first = F.substr(token, F.lit(1), F.lit(1))
    return (F.when(first.rlike(r"^\p{N}"), F.lit("digit"))
             .when(first.rlike(r"^\p{Lu}") & (prev != START), F.lit("cap"))
             .when(first.rlike(r"^\p{L}"), F.lit("low"))
             .otherwise(F.lit("other")))


def context_keys(ctx: DataFrame) -> DataFrame:
    """Add one key column per context kind (``k_pwn`` ... ``k_sfx``)."""
    w, p, n = F.coalesce("w", F.lit("")), F.col("p"), F.col("n")
    return ctx.select(
        "*",
        F.concat_ws(SEP, p, w, n).alias("k_pwn"),
        F.concat_ws(SEP, p, w).alias("k_pw"),
        F.concat_ws(SEP, w, n).alias("k_wn"),
        w.alias("k_w"),
        F.concat_ws(SEP, _shape(F.col("token"), p), F.right(w, F.lit(3))).alias("k_sfx"))


def train(tagged: DataFrame, id_col: str = "sentence_id", max_rare_count: int = 3) -> DataFrame:
    """Train a tagger table from ``id, tokens, tags`` rows.

    Only rows whose tags are present and as long as the tokens take part.
    Per context key the most frequent tag wins, ties going to the smaller tag.
    The suffix model learns from rare words only, as they resemble unseen ones.
    """
    usable = tagged.where(F.col("tags").isNotNull() & (F.size("tokens") == F.size("tags")))
    ctx = context_keys(token_contexts(usable, [id_col], "tokens", "tags")).where(F.col("tag").isNotNull())
    ctx = ctx.select("tag", "w", *[F.col("k_" + k) for k in KINDS])
    word_counts = ctx.groupBy("w").agg(F.count(F.lit(1)).alias("wc"))
    rare = ctx.join(word_counts.where(F.col("wc") <= max_rare_count), "w", "left_semi")
    keyed = ctx.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col("k_" + k).alias("key"), F.col("tag").alias("tag"))
        for k in KINDS if k != "sfx"])).alias("r")).select("r.*")
    keyed = keyed.unionByName(rare.select(F.lit("sfx").alias("kind"), F.col("k_sfx").alias("key"), "tag"))
    counts = keyed.groupBy("kind", "key", "tag").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("kind", "key").agg(
        F.min_by("tag", F.struct((-F.col("n")).alias("neg_n"), F.col("tag"))).alias("tag"),
        F.max("n").alias("n"))
    # Pruning reads this table once per context kind: cut the lineage with a
    # reliable checkpoint (shared folder) instead of recounting each time.
    shared_dir(tagged.sparkSession)
    return prune(best.checkpoint())


def prune(model: DataFrame) -> DataFrame:
    """Drop context entries whose tag the next backoff level would give anyway.

    Exact: tagging with the pruned table gives the same tags. ``wn`` entries
    equal to the word's tag go first; ``pw`` entries equal to the word's tag
    go when no ``wn`` entry of that word is left; ``pwn`` entries go when they
    equal what the remaining ``pw``, ``wn`` and ``w`` entries would give.
    """
    def kind(k, *names):
        parts = F.split("key", SEP)
        return model.where(F.col("kind") == k).select(
            "key", "tag", "n", *[parts.getItem(i).alias(c) for i, c in enumerate(names)])

    w = kind("w", "cw").select("cw", F.col("tag").alias("w_tag"))
    wn = kind("wn", "cw", "cn").join(w, "cw", "left")
    wn = wn.where(F.col("w_tag").isNull() | (F.col("tag") != F.col("w_tag")))
    wn_words = wn.select("cw").distinct().withColumn("has_wn", F.lit(True))
    pw = kind("pw", "cp", "cw").join(w, "cw", "left").join(wn_words, "cw", "left")
    pw = pw.where(F.col("w_tag").isNull() | (F.col("tag") != F.col("w_tag")) | F.col("has_wn").isNotNull())
    pwn = (kind("pwn", "cp", "cw", "cn")
           .join(pw.select("cp", "cw", F.col("tag").alias("pw_tag")), ["cp", "cw"], "left")
           .join(wn.select("cw", "cn", F.col("tag").alias("wn_tag")), ["cw", "cn"], "left")
           .join(w, "cw", "left"))
    fallback = F.coalesce("pw_tag", "wn_tag", "w_tag")
    pwn = pwn.where(fallback.isNull() | (F.col("tag") != fallback))
    cols = ["kind", "key", "tag", "n"]
    rest = model.where(F.col("kind").isin("w", "sfx"))
    return (rest.select(*cols)
            .unionByName(wn.select(F.lit("wn").alias("kind"), "key", "tag", "n"))
            .unionByName(pw.select(F.lit("pw").alias("kind"), "key", "tag", "n"))
            .unionByName(pwn.select(F.lit("pwn").alias("kind"), "key", "tag", "n")))


def rule_tag(ctx: DataFrame) -> Column:
    """Tag from the token's shape, suffix and previous word (for unseen words)."""
    t, w, p = F.col("token"), F.col("w"), F.col("p")
    punct = F.create_map(*[x for k, v in PUNCTUATION_TAGS.items() for x in (F.lit(k), F.lit(v))])
    letters = F.length(F.regexp_replace(t, r"[^\p{L}]", ""))
    return (F.when(~t.rlike(r"[\p{L}\p{N}]"), F.coalesce(punct[t], F.lit("SYM")))
             .when(t.rlike(r"^\p{N}"), F.lit("CD"))
             .when(t.rlike(r"^\p{Lu}") & (p != START), F.lit("NNP"))
             .when(p.isin(MODALS_AND_TO), F.lit("VB"))
             .when((letters >= 5) & w.endswith("ing"), F.lit("VBG"))
             .when((letters >= 5) & w.endswith("ed"), F.lit("VBD"))
             .when((letters >= 5) & w.endswith("ly"), F.lit("RB"))
             .when((letters >= 5) & w.rlike("(ous|ful|ive|able|ible|less)$"), F.lit("JJ"))
             .when((letters >= 4) & w.endswith("s") & ~w.rlike("(ss|us|is)$"), F.lit("NNS"))
             .otherwise(F.lit("NN")))


def lexicon_model(spark, lexicon: list[tuple[str, str]] = DEFAULT_LEXICON) -> DataFrame:
    """A tagger table holding only word entries, from a (word, tag) lexicon."""
    return spark.createDataFrame([("w", w, t, 1) for w, t in lexicon], "kind string, key string, tag string, n long")


def tag(ctx: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``tag`` to token contexts using a tagger table, most specific context first.

    Each kind's entries are broadcast when a count shows they are small; larger
    ones are shuffle-joined, with AQE splitting skewed keys such as very common
    words.
    """
    keyed = context_keys(ctx)
    out = keyed
    # One small job counts the entries of every kind; each kind is broadcast
    # only when that count is within the limit.
    sizes = {r["kind"]: r["count"] for r in model.groupBy("kind").count().collect()}
    for k in KINDS:
        part = model.where(F.col("kind") == k).select(F.col("key").alias("k_" + k), F.col("tag").alias("t_" + k))
        if sizes.get(k, 0) <= BROADCAST_MAX_ROWS:
            part = F.broadcast(part)
        out = out.join(part, "k_" + k, "left")
    chosen = F.coalesce(*[F.col("t_" + k) for k in KINDS], rule_tag(out))
    return out.select(*ctx.columns, chosen.alias("tag"))
