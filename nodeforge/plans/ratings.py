"""User-film interaction jobs: ingestion, the typed rating graph, link splits and scoring.

The rating log is heavy-tailed (one account writes a large share of rows), so
every per-user step aggregates map-side before shuffling and joins rely on
adaptive skew handling rather than on one task per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodeforge.functions.hashing import h, hash_bucket, key_text, standard_normal
from nodeforge.operators.metrics import roc_auc
from nodeforge.operators.ordering import global_rank
from nodeforge.operators.sampling import deal_to_splits, draw_non_links, shortfalls
from nodeforge.sources.tables import Tables, rewritten

RATING_COLUMNS = ["user_id", "film_id", "rating", "rated_at", "received_at"]
SPLITS = ("train", "val", "test")


# ---------------------------------------------------------------- films


def film_tags(films: DataFrame) -> DataFrame:
    """Films with ``tags``: sorted distinct non-empty pieces of ``genres`` split at '|'.

    Pieces are kept exactly as written (case and blanks count); null genres
    give an empty list.
    """
    pieces = F.split(F.coalesce(F.col("genres"), F.lit("")), r"\|", -1)
    tags = F.array_sort(F.array_distinct(F.filter(pieces, lambda x: x != F.lit(""))))
    return films.select("film_id", "title", tags.alias("tags")).withColumn("n_tags", F.size("tags"))


def film_tag_rows(films: DataFrame) -> DataFrame:
    """One ``(film_id, tag)`` row per distinct tag of a film."""
    return film_tags(films).select("film_id", F.explode("tags").alias("tag"))


def ingest_films(spark: SparkSession, base: str) -> DataFrame:
    """Film catalogue with its tag list per film."""
    return film_tags(Tables(spark, base).films)


INGEST_FILMS_SQL = """
select film_id, title,
       coalesce(list_sort(list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> ''))), []) as tags,
       coalesce(len(list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> ''))), 0)::int as n_tags
from films
"""


# ---------------------------------------------------------------- ratings


def _known_films(films: DataFrame) -> DataFrame:
    return films.select("film_id").withColumn("_known", F.lit(True))


def classify_ratings(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Distinct rating rows with ``reason``: null when valid, else the first failing check."""
    distinct_rows = ratings.select(*RATING_COLUMNS).dropDuplicates()
    r = F.col("rating")
    good_rating = r.isNotNull() & (r >= 0.5) & (r <= 5.0) & ((r * 2) == F.floor(r * 2))
    joined = distinct_rows.join(_known_films(films), "film_id", "left")
    reason = (
        F.when(~F.coalesce(good_rating, F.lit(False)), F.lit("bad_rating"))
        .when(F.col("rated_at").isNull(), F.lit("no_time"))
        .when(F.col("_known").isNull(), F.lit("unknown_film"))
    )
    return joined.select(*RATING_COLUMNS, reason.alias("reason"))


def clean_ratings(ratings: DataFrame, films: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rating log into distinct valid rows and a quarantine with reasons."""
    classified = classify_ratings(ratings, films)
    clean = classified.where(F.col("reason").isNull()).select(*RATING_COLUMNS)
    quarantine = classified.where(F.col("reason").isNotNull())
    return clean, quarantine


def ingest_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Clean rating events: distinct valid rows, all five columns unchanged."""
    t = Tables(spark, base)
    return clean_ratings(t.ratings, t.films)[0]


def write_ingested_ratings(spark: SparkSession, base: str, out: str) -> None:
    """Write clean ratings and the quarantine; overwriting makes a rerun add no duplicates."""
    t = Tables(spark, base)
    clean, quarantine = clean_ratings(t.ratings, t.films)
    clean.write.mode("overwrite").parquet(f"{out}/ratings_clean")
    quarantine.write.mode("overwrite").parquet(f"{out}/ratings_quarantine")


_VALID_SQL = """
  select distinct r.* from ratings r join films f using (film_id)
  where r.rating is not null and r.rating between 0.5 and 5.0 and r.rating * 2 = floor(r.rating * 2)
    and r.rated_at is not null
"""

INGEST_RATINGS_SQL = _VALID_SQL


def current_ratings(valid_rows: DataFrame) -> DataFrame:
    """Current rating per (user, film): latest rated_at, then received_at, then highest rating.

    The result depends only on the set of rows, so merging batches in any
    order (or twice) gives the same table.
    """
    latest = F.max(F.struct("rated_at", "received_at", "rating")).alias("_cur")
    agg = valid_rows.dropDuplicates(RATING_COLUMNS).groupBy("user_id", "film_id").agg(
        latest, F.count(F.lit(1)).alias("n_rows")
    )
    return agg.select(
        "user_id", "film_id", F.col("_cur.rating").alias("rating"), F.col("_cur.rated_at").alias("rated_at"), "n_rows"
    )


def merge_ratings(current_rows: DataFrame, new_rows: DataFrame, films: DataFrame) -> DataFrame:
    """Merge new raw rows into the stored valid rows; returns the new keyed current table."""
    valid_new = clean_ratings(new_rows, films)[0]
    return current_ratings(current_rows.select(*RATING_COLUMNS).unionByName(valid_new))


def upsert_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Keyed table of the current rating of each user for each film."""
    return current_ratings(ingest_ratings(spark, base))


UPSERT_RATINGS_SQL = f"""
with v as ({_VALID_SQL}),
ranked as (
  select *, row_number() over (partition by user_id, film_id
                               order by rated_at desc, received_at desc, rating desc) as rn,
         count(*) over (partition by user_id, film_id) as n_rows
  from v)
select user_id, film_id, rating, rated_at, n_rows from ranked where rn = 1
"""


# ---------------------------------------------------------------- dense ids and the typed graph


def dense_user_index(rows: DataFrame) -> DataFrame:
    """Users numbered 0..n-1 by first appearance (earliest received_at, ties by id)."""
    users = rows.groupBy("user_id").agg(
        F.min("received_at").alias("first_seen"), F.count(F.lit(1)).alias("n_rows")
    )
    return global_rank(users, ["first_seen", "user_id"], "user_idx")


def dense_user_ids(spark: SparkSession, base: str) -> DataFrame:
    """Dense user ids in order of first appearance in the whole rating log."""
    idx = dense_user_index(Tables(spark, base).ratings)
    return idx.select("user_id", "user_idx", "first_seen", "n_rows")


DENSE_USER_IDS_SQL = """
select user_id, row_number() over (order by min(received_at), user_id) - 1 as user_idx,
       min(received_at) as first_seen, count(*) as n_rows
from ratings group by user_id
"""


def rating_graph(ratings: DataFrame, films: DataFrame) -> dict[str, DataFrame]:
    """Typed user-film graph parts.

    ``edges``: ratings rows with a known film (repeats kept); ``users``:
    ``(user_id, user_idx)``; ``films``: ``(film_id, film_idx)``;
    ``dropped``: rows whose film is unknown.
    """
    film_ids = films.select("film_id")
    film_idx = global_rank(film_ids, ["film_id"], "film_idx")
    kept = ratings.join(film_ids, "film_id", "left_semi")
    dropped = ratings.join(film_ids, "film_id", "left_anti")
    users = dense_user_index(kept).select("user_id", "user_idx")
    return {"edges": kept, "users": users, "films": film_idx, "dropped": dropped}


def typed_edges(graph: dict[str, DataFrame]) -> DataFrame:
    """Both directions of every kept rating as typed edges with dense ids."""
    e = graph["edges"].select("user_id", "film_id").join(graph["users"], "user_id").join(graph["films"], "film_id")
    both = F.explode(
        F.array(
            F.struct(F.lit("user").alias("src_type"), F.lit("rates").alias("rel"), F.lit("film").alias("dst_type"),
                     F.col("user_idx").alias("src"), F.col("film_idx").alias("dst")),
            F.struct(F.lit("film").alias("src_type"), F.lit("rev_rates").alias("rel"), F.lit("user").alias("dst_type"),
                     F.col("film_idx").alias("src"), F.col("user_idx").alias("dst")),
        )
    )
    return e.select(both.alias("e")).select("e.*")


def build_rating_graph(spark: SparkSession, base: str) -> DataFrame:
    """Typed user-film edge table with dense ids, one row per rating and direction."""
    t = Tables(spark, base)
    return typed_edges(rating_graph(t.ratings, t.films))


def film_feature_rows(films: DataFrame) -> DataFrame:
    """Sparse film features: ``(film_id, tag, tag_idx)`` over the sorted tag vocabulary."""
    rows = film_tag_rows(films)
    vocab = global_rank(rows.select("tag").distinct(), ["tag"], "tag_idx")
    return rows.join(vocab, "tag")


def write_rating_graph(spark: SparkSession, base: str, out: str) -> None:
    """Write node id maps per type, sparse film features, the edge table per relation and the count of dropped rows."""
    t = Tables(spark, base)
    g = rating_graph(t.ratings, t.films)
    g["users"] = rewritten(g["users"], f"{out}/nodes/ntype=user")
    g["films"] = rewritten(g["films"], f"{out}/nodes/ntype=film")
    film_feature_rows(t.films).join(g["films"], "film_id").write.mode("overwrite").parquet(f"{out}/film_features")
    typed_edges(g).write.mode("overwrite").partitionBy("rel").parquet(f"{out}/edges")
    g["dropped"].agg(F.count(F.lit(1)).alias("unknown_film")).write.mode("overwrite").parquet(f"{out}/dropped")


_FILM_IDX_SQL = "select film_id, row_number() over (order by film_id) - 1 as film_idx from films"
_KEPT_SQL = "select r.* from ratings r where r.film_id in (select film_id from films)"
_USER_IDX_SQL = f"""
select user_id, row_number() over (order by min(received_at), user_id) - 1 as user_idx
from ({_KEPT_SQL}) group by user_id
"""

BUILD_RATING_GRAPH_SQL = f"""
with fi as ({_FILM_IDX_SQL}), ui as ({_USER_IDX_SQL}),
e as (select u.user_idx, f.film_idx from ({_KEPT_SQL}) k join ui u using (user_id) join fi f using (film_id))
select 'user' as src_type, 'rates' as rel, 'film' as dst_type, user_idx as src, film_idx as dst from e
union all
select 'film', 'rev_rates', 'user', film_idx, user_idx from e
"""


def rating_graph_edge_counts(spark: SparkSession, base: str) -> DataFrame:
    """Edges per relation, nodes per type and isolated films; all five rows always present."""
    t = Tables(spark, base)
    g = rating_graph(t.ratings, t.films)
    n_edges = g["edges"].agg(F.count(F.lit(1)).alias("n"))
    rows = [
        n_edges.select(F.lit("edges").alias("kind"), F.lit("user/rates/film").alias("name"), "n"),
        n_edges.select(F.lit("edges").alias("kind"), F.lit("film/rev_rates/user").alias("name"), "n"),
        g["users"].agg(F.count(F.lit(1)).alias("n")).select(F.lit("nodes").alias("kind"), F.lit("user").alias("name"), "n"),
        t.films.agg(F.count(F.lit(1)).alias("n")).select(F.lit("nodes").alias("kind"), F.lit("film").alias("name"), "n"),
        t.films.select("film_id").join(g["edges"].select("film_id"), "film_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("n")).select(F.lit("isolated").alias("kind"), F.lit("film").alias("name"), "n"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


RATING_GRAPH_EDGE_COUNTS_SQL = f"""
with k as ({_KEPT_SQL})
select 'edges' as kind, 'user/rates/film' as name, (select count(*) from k) as n
union all select 'edges', 'film/rev_rates/user', (select count(*) from k)
union all select 'nodes', 'user', (select count(distinct user_id) from k)
union all select 'nodes', 'film', (select count(*) from films)
union all select 'isolated', 'film', (select count(*) from films where film_id not in (select film_id from k))
"""


def to_homogeneous_rating_graph(spark: SparkSession, base: str) -> DataFrame:
    """One consecutive id range: users first by user_idx, then films offset by the user count."""
    t = Tables(spark, base)
    g = rating_graph(t.ratings, t.films)
    n_users = g["users"].count()
    users = g["users"].select(F.lit("user").alias("ntype"), F.col("user_id").alias("id"), F.col("user_idx").alias("global_id"))
    films = g["films"].select(
        F.lit("film").alias("ntype"), F.col("film_id").alias("id"), (F.lit(n_users) + F.col("film_idx")).alias("global_id")
    )
    return users.unionByName(films)


TO_HOMOGENEOUS_RATING_GRAPH_SQL = f"""
with ui as ({_USER_IDX_SQL}), fi as ({_FILM_IDX_SQL})
select 'user' as ntype, user_id as id, user_idx as global_id from ui
union all
select 'film', film_id, (select count(*) from ui) + film_idx from fi
"""


# ---------------------------------------------------------------- genre profiles


def known_pairs(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Distinct (user_id, film_id) of ratings whose film is in the catalogue."""
    return ratings.select("user_id", "film_id").join(films.select("film_id"), "film_id", "left_semi").distinct()


def genre_profile(pairs: DataFrame, tag_rows: DataFrame, keys=("user_id",)) -> DataFrame:
    """Share of a user's distinct films carrying each tag, with the film count.

    Shares are ``count / n_films`` (one division), so equal profiles compare
    equal exactly.
    """
    n_films = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_films"))
    counts = pairs.join(tag_rows, "film_id").groupBy(*keys, "tag").agg(F.count(F.lit(1)).alias("c"))
    return counts.join(n_films, list(keys)).withColumn("share", F.col("c") / F.col("n_films"))


def user_genre_profile(spark: SparkSession, base: str) -> DataFrame:
    """Each user's mean genre vector over distinct rated films, in long form."""
    t = Tables(spark, base)
    prof = genre_profile(known_pairs(t.ratings, t.films), film_tag_rows(t.films))
    return prof.select("user_id", "tag", "share", "n_films")


_PAIRS_SQL = "select distinct user_id, film_id from ratings where film_id in (select film_id from films)"
_TAG_ROWS_SQL = """
select distinct film_id, unnest(list_filter(string_split(genres, '|'), lambda x: x <> '')) as tag from films
"""

USER_GENRE_PROFILE_SQL = f"""
with p as ({_PAIRS_SQL}), t as ({_TAG_ROWS_SQL}),
n as (select user_id, count(*) as n_films from p group by user_id)
select p.user_id, t.tag, count(*) / any_value(n.n_films) as share, any_value(n.n_films) as n_films
from p join t using (film_id) join n using (user_id)
group by p.user_id, t.tag
"""


# ---------------------------------------------------------------- link split with negatives


def split_positives(pairs: DataFrame, seed: int = 42, val: float = 0.1, test: float = 0.2) -> DataFrame:
    """Assign distinct positive pairs to test / val / train by rank of a seeded hash.

    The first ``floor(test*E)`` pairs by ``h(seed:split:user:film)`` (ties by
    ids) are test, the next ``floor(val*E)`` val, the rest train.
    """
    hp = h(seed, "split", F.col("user_id"), F.col("film_id"))
    scored = pairs.withColumn("_h", hp)
    ranked = global_rank(scored, ["_h", "user_id", "film_id"], "_rank", bucket=hash_bucket(F.col("_h")))
    e = pairs.count()
    n_test, n_val = int(e * test), int(e * val)
    split = (
        F.when(F.col("_rank") < n_test, F.lit("test"))
        .when(F.col("_rank") < n_test + n_val, F.lit("val"))
        .otherwise(F.lit("train"))
    )
    return ranked.select(split.alias("split"), "user_id", "film_id")


def draw_negatives(positives: DataFrame, films: DataFrame, seed: int = 42) -> tuple[DataFrame, dict[str, int]]:
    """One non-link per positive, dealt to the splits by their sizes, and what each split lacks.

    A user gets as many non-links as links while unrated films are left, so
    activity alone doesn't tell links from non-links.  The chosen pairs are
    persisted, so jobs reading them do not repeat the draws.
    """
    need = split_sizes(positives)
    catalogue = global_rank(films.select("film_id").where("film_id is not null").distinct(), ["film_id"], "idx").persist()
    links = positives.join(catalogue, "film_id").select("user_id", "idx")
    choices = positives.select("user_id").distinct().withColumn("n", F.lit(catalogue.count()))
    drawn, found = draw_non_links(links, choices, "user_id", seed)
    pairs = drawn.join(catalogue, "idx").select("user_id", "film_id")
    return deal_to_splits(pairs, need, seed).persist(), shortfalls(need, found)


def split_sizes(positives: DataFrame) -> dict[str, int]:
    """Number of positives per split, the held-out splits first."""
    sizes = dict(positives.groupBy("split").count().collect())
    return {s: sizes[s] for s in ("test", "val", "train") if s in sizes}


def link_split(pairs: DataFrame, films: DataFrame, seed: int = 42) -> dict:
    """Positives by split, negatives per split and the split's message edges."""
    # positives feed several jobs below; keep them instead of recomputing
    pos = split_positives(pairs, seed).persist()
    neg, shortfall = draw_negatives(pos, films, seed)
    supervision = pos.withColumn("label", F.lit(1)).unionByName(neg.withColumn("label", F.lit(0)))
    train = pos.where(F.col("split") == "train").select("user_id", "film_id")
    trainval = pos.where(F.col("split").isin("train", "val")).select("user_id", "film_id")
    messages = (
        train.withColumn("split", F.lit("train"))
        .unionByName(train.withColumn("split", F.lit("val")))
        .unionByName(trainval.withColumn("split", F.lit("test")))
    )
    return {"pairs": supervision, "messages": messages, "shortfall": shortfall}


def split_rating_links(spark: SparkSession, base: str) -> DataFrame:
    """Supervision pairs 70/10/20 with one sampled non-link per positive in each split."""
    t = Tables(spark, base)
    parts = link_split(known_pairs(t.ratings, t.films), t.films)
    return parts["pairs"].select("split", "user_id", "film_id", F.col("label").cast("int"))


def profile_scores(pairs: DataFrame, messages: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Dot product of the user's split profile and the film's tag vector for every pair.

    Score = (number of the user's message films sharing each of the film's
    tags, summed) / (user's message films); 0 when the user has none.
    """
    prof = genre_profile(messages, tag_rows, keys=("split", "user_id")).select("split", "user_id", "tag", "c")
    n_msg = messages.groupBy("split", "user_id").agg(F.count(F.lit(1)).alias("n_films"))
    pair_tag = pairs.join(tag_rows, "film_id").join(prof, ["split", "user_id", "tag"], "left")
    num = pair_tag.groupBy("split", "user_id", "film_id").agg(F.sum(F.coalesce("c", F.lit(0))).alias("num"))
    scored = pairs.join(num, ["split", "user_id", "film_id"], "left").join(n_msg, ["split", "user_id"], "left")
    score = F.when(F.col("n_films") > 0, F.coalesce("num", F.lit(0)) / F.col("n_films")).otherwise(F.lit(0.0))
    return scored.withColumn("score", score.cast("double"))


def held_out_link_auc(spark: SparkSession, base: str) -> DataFrame:
    """AUC per split of genre-profile similarity scores on held-out user-film links."""
    t = Tables(spark, base)
    parts = link_split(known_pairs(t.ratings, t.films), t.films)
    # the AUC reads the scores twice (quantile bounds, then ranks): keep them
    scored = profile_scores(parts["pairs"], parts["messages"], film_tag_rows(t.films)).persist()
    return roc_auc(scored, "score", "label", by=["split"])


# ---------------------------------------------------------------- embeddings, samples, sketches


def node_embeddings(nodes: DataFrame, dim: int = 64, seed: int = 42) -> DataFrame:
    """Standard-normal start vectors from hashed ``seed:emb:ntype:id:k``."""
    def value(k):
        return standard_normal(F.concat_ws(":", F.lit(str(seed)), F.lit("emb"), F.col("ntype"), F.col("id").cast("string"), k.cast("string")))

    return nodes.select("ntype", "id", F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), value).alias("embedding"))


def init_node_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Repeatable 64-wide start vectors for every film and every rating user."""
    t = Tables(spark, base)
    films = t.films.select(F.lit("film").alias("ntype"), F.col("film_id").alias("id"))
    users = t.ratings.select(F.lit("user").alias("ntype"), F.col("user_id").alias("id")).distinct()
    return node_embeddings(films.unionByName(users))


def sample_nodes_per_type(spark: SparkSession, base: str, k: int = 30, seed: int = 42) -> DataFrame:
    """Up to ``k`` nodes per type by smallest seeded hash, with degree among the sample."""
    t = Tables(spark, base)
    pairs = known_pairs(t.ratings, t.films)
    films = t.films.select(F.lit("film").alias("ntype"), F.col("film_id").alias("id"))
    users = pairs.select(F.lit("user").alias("ntype"), F.col("user_id").alias("id")).distinct()

    def top(nodes):
        hv = h(seed, "typesample", F.col("ntype"), F.col("id"))
        return nodes.withColumn("_h", hv).orderBy("_h", "id").limit(k).select("ntype", "id")

    su, sf = top(users), top(films)
    # both samples hold at most k rows, so broadcasting them is bounded
    inner = pairs.join(F.broadcast(su.select(F.col("id").alias("user_id"))), "user_id", "left_semi").join(
        F.broadcast(sf.select(F.col("id").alias("film_id"))), "film_id", "left_semi"
    )
    du = inner.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    df_ = inner.groupBy(F.col("film_id").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    out_u = su.join(du, "id", "left")
    out_f = sf.join(df_, "id", "left")
    return out_u.unionByName(out_f).select("ntype", "id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"))


def _h_sql(expr: str) -> str:
    return f"('0x' || substr(md5({expr}), 1, 15))::bigint"


SAMPLE_NODES_PER_TYPE_SQL = f"""
with p as ({_PAIRS_SQL}),
su as (select user_id as id from (select distinct user_id from p)
       order by {_h_sql("'42:typesample:user:' || user_id")}, user_id limit 30),
sf as (select film_id as id from films order by {_h_sql("'42:typesample:film:' || film_id")}, film_id limit 30),
inner_p as (select * from p where user_id in (select id from su) and film_id in (select id from sf))
select 'user' as ntype, id, (select count(*) from inner_p where user_id = su.id) as degree from su
union all
select 'film', id, (select count(*) from inner_p where film_id = sf.id) from sf
"""


def approx_film_reach(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct raters per film from mergeable HLL sketches, with exact row counts.

    Sketches are built per partition and merged, so a film rated by one
    very active account costs no more than any other.  The estimate is
    capped by the row count, which it can never exceed.
    """
    r = Tables(spark, base).ratings
    agg = r.groupBy("film_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("_est"), F.count(F.lit(1)).alias("n_rows")
    )
    return agg.select("film_id", F.least(F.col("_est"), F.col("n_rows")).cast("long").alias("reach"), "n_rows")


# ---------------------------------------------------------------- knowledge-graph triples


def film_triples(films: DataFrame) -> dict[str, DataFrame]:
    """Film facts as (head, relation, tail) with one entity dictionary for both ends."""
    ft = film_tags(films)
    head = F.col("film_id").cast("string")
    genre = ft.select(head.alias("head"), F.lit(0).alias("rel_id"), F.explode("tags").alias("tail"))
    titled = ft.select(head.alias("head"), F.lit(1).alias("rel_id"), F.trim(F.col("title")).alias("tail"))
    triples = genre.unionByName(titled).distinct()
    ents = triples.select(F.col("head").alias("entity")).unionByName(triples.select(F.col("tail").alias("entity"))).distinct()
    entities = global_rank(ents, ["entity"], "entity_id")
    out = (
        triples.join(entities.select(F.col("entity").alias("head"), F.col("entity_id").alias("head_id")), "head")
        .join(entities.select(F.col("entity").alias("tail"), F.col("entity_id").alias("tail_id")), "tail")
        .select("head_id", F.col("rel_id").cast("int"), "tail_id")
    )
    return {"entities": entities, "triples": out}


def build_film_triples(spark: SparkSession, base: str) -> DataFrame:
    """Integer triples (head_id, rel_id, tail_id) of film genre and title facts."""
    return film_triples(Tables(spark, base).films)["triples"]


BUILD_FILM_TRIPLES_SQL = f"""
with t as (
  select film_id::varchar as head, 0 as rel_id, tag as tail from ({_TAG_ROWS_SQL})
  union
  select film_id::varchar, 1, trim(title) from films),
e as (select entity, row_number() over (order by entity) - 1 as entity_id
      from (select head as entity from t union select tail from t))
select h.entity_id as head_id, t.rel_id::int as rel_id, tl.entity_id as tail_id
from t join e h on h.entity = t.head join e tl on tl.entity = t.tail
"""


# ---------------------------------------------------------------- caller-supplied link losses


def dot_decoder(u: Column, v: Column) -> Column:
    """Link score as the dot product of two equally long vectors."""
    return F.aggregate(F.zip_with(u, v, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


def bce_with_logits_loss(score: Column, label: Column) -> Column:
    """Binary cross-entropy of a logit against a 0/1 label, in the overflow-safe form."""
    return F.greatest(score, F.lit(0.0)) - score * label + F.log1p(F.exp(-F.abs(score)))


def link_loss(pairs: DataFrame, left: DataFrame, right: DataFrame, decoder, criterion, by=("split",)) -> DataFrame:
    """Mean ``criterion(decoder(left_vec, right_vec), label)`` over labelled pairs, per ``by``.

    ``pairs`` has ``user_id``, ``film_id``, ``label`` and ``by``; ``left`` /
    ``right`` hold ``(user_id, vec)`` / ``(film_id, vec)``.  Decoder and
    criterion are column functions, so they run inside the JVM plan.  Vectors
    are never broadcast: Spark takes an array for one number when it estimates
    the size of a table.
    """
    j = pairs.join(left.withColumnRenamed("vec", "_u").hint("merge"), "user_id")
    j = j.join(right.withColumnRenamed("vec", "_v").hint("merge"), "film_id")
    scored = j.withColumn("score", decoder(F.col("_u"), F.col("_v")))
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(criterion(F.col("score"), F.col("label").cast("double"))).alias("loss"))


def custom_link_loss(spark: SparkSession, base: str) -> DataFrame:
    """Loss per split of the supervision pairs, scored by the dot product of the start embeddings."""
    t = Tables(spark, base)
    pairs = link_split(known_pairs(t.ratings, t.films), t.films)["pairs"]
    users = pairs.select(F.lit("user").alias("ntype"), F.col("user_id").alias("id")).distinct()
    films = t.films.select(F.lit("film").alias("ntype"), F.col("film_id").alias("id"))
    emb = node_embeddings(users.unionByName(films))
    left = emb.where(F.col("ntype") == "user").select(F.col("id").alias("user_id"), F.col("embedding").alias("vec"))
    right = emb.where(F.col("ntype") == "film").select(F.col("id").alias("film_id"), F.col("embedding").alias("vec"))
    return link_loss(pairs, left, right, dot_decoder, bce_with_logits_loss)
