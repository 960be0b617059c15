"""Score texts with a hierarchical Pitman-Yor language model of words and their contexts.

Each previous word, and the start of a text, has a Chinese restaurant whose
customers are the words that follow it.  Customers who open a table send one customer to the
parent restaurant that all contexts share.  The seating is
sampled by Gibbs: the customers of one word in one restaurant leave together and are seated again
one by one, given all other tables.  Scores average the predictive probabilities of several samples.

The corpus is handled in blocks of documents.  A block sends each distinct pair of
context and word once, with its count, to the word's bucket; buckets sample the seating.
So a pair that makes up a third of the corpus costs as much as any other.  Totals of a context are added up
in the bucket of the context's own word; only totals of the whole model pass through the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from tessella.llm.batches import discard, stored, utf8, words
from tessella.session import read_table

_END = xxh64_intdigest(b"\n")  # the end of a text, and the context of its first word; no word holds white space
_BLOCK_TOKENS = 4_000_000
_BUCKET_TOKENS = 2_000_000


def _packed(values: np.ndarray) -> bytes:
    """Values compressed by place of their bytes; hashes, mostly in ascending runs, as differences from the one before."""
    flat = np.ascontiguousarray(values).ravel()
    if flat.dtype == np.uint64:
        flat = np.diff(flat, prepend=np.uint64(0))
    return zstandard.ZstdCompressor(level=1).compress(flat.view(np.uint8).reshape(len(flat), flat.itemsize).T.tobytes())


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    places = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    values = np.ascontiguousarray(places.T).view(kind).ravel()
    return np.cumsum(values, dtype=np.uint64) if kind == "u8" else values


def _contexts_of(hashes: np.ndarray) -> np.ndarray:
    """Names of the words' restaurants: the upper 40 bits of their hashes, so that two of a million words rarely share one."""
    return hashes >> np.uint64(24)


class _Numbers(dict):
    """Numbers words from 0 as they come."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _token_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of numbered tokens, with the words' hashes in ascending order and the number of training tokens."""
    id_kind = docs.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        made = held = 0
        numbers, ids, training, tokens = _Numbers({b"\n": 0}), [], [], []

        def finish() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxh64_intdigest, numbers), np.uint64, len(numbers))
            order = np.argsort(hashes)
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            lengths = np.array([len(t) for t in tokens], np.int64)
            flat, hashes = place[np.concatenate(tokens)], hashes[order]
            return pa.RecordBatch.from_arrays(
                [pa.array([first + made]), pa.ListArray.from_arrays([0, len(ids)], pa.concat_arrays(ids)), pa.array([training]), pa.array([_packed(lengths)]),
                 pa.array([_packed(flat)]), pa.array([_packed(hashes)]), pa.array([int(lengths[training].sum())])],
                ["block", "doc_ids", "training", "lengths", "tokens", "words", "n"])

        for batch in batches:
            texts = batch.column(2)
            for i, in_training in enumerate(batch.column(1).to_pylist()):
                split = words(texts[i].as_py())
                split.append(b"\n")
                tokens.append(np.fromiter(map(numbers.__getitem__, split), np.int32, len(split)))
                ids.append(batch.column(0).slice(i, 1))
                training.append(in_training)
                held += len(split)
                if held >= _BLOCK_TOKENS:
                    yield finish()
                    made, held = made + 1, 0
                    numbers, ids, training, tokens = _Numbers({b"\n": 0}), [], [], []
        if tokens:
            yield finish()

    return docs.mapInArrow(blocks, f"block bigint, doc_ids array<{id_kind}>, training array<boolean>, lengths binary, tokens binary, "
                                   "words binary, n bigint")


def _pairs(tokens: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs as numbers of words and contexts, sorted, and each token's pair."""
    contexts = np.empty(len(tokens), np.int64)
    contexts[1:] = tokens[:-1]
    contexts[np.cumsum(lengths) - lengths] = np.searchsorted(hashes, np.uint64(_END))
    keys, inverse = np.unique(tokens * np.int64(len(hashes)) + contexts, return_inverse=True)
    return *np.divmod(keys, len(hashes)), inverse


def _buckets_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets of hashes; they ascend with the hashes."""
    return (hashes >> np.uint64(40)).astype(np.int64) * buckets >> 24


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the sums of each row of values by key, and each entry's key."""
    distinct, number = np.unique(keys, return_inverse=True)
    return distinct, np.array([np.bincount(number, weights=v, minlength=len(distinct)) for v in values]).reshape(len(values), -1), number


def seat(customers: np.ndarray, others: np.ndarray, room: np.ndarray, total: float, discount: float, strength: float,
         parent_discount: float, parent_strength: float, random: np.random.Generator) -> np.ndarray:
    """Tables of each word in each restaurant after its customers are seated one by one.

    ``others``: customers of the word in the parent restaurant without this restaurant's;
    ``room``: tables of other words here; ``total``: all customers of the parent.  From the
    sixteenth customer on they come in groups of at most an eighth of those seated, so that the rounds are logarithmic.
    """
    tables = np.minimum(customers, 1)
    seated = 1
    active = np.flatnonzero(customers > 1)
    while len(active):
        t = tables[active]
        group = np.minimum(customers[active] - seated, max(1, seated // 8) if seated >= 16 else 1)
        fresh = (strength + discount * (room[active] + t)) * np.maximum(others[active] + t - parent_discount, 1e-9) / (parent_strength + total)
        tables[active] = t + random.binomial(group, fresh / (fresh + seated - discount * t))
        seated += max(1, seated // 8) if seated >= 16 else 1
        active = active[customers[active] > seated]
    return tables


def _discount(once: float, twice: float) -> float:
    """The usual estimate from how many counts are one and two."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text",
                sweeps: int = 4, samples: int = 3, strength: float = 1.0, parent_strength: float = 1.0) -> DataFrame:
    """Per document: ``doc_id``, ``training``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are the lower-cased words of a text and its end.  The model learns from rows where
    ``training`` holds (null: not).  Every word that precedes another there has a context restaurant.
    ``n_known`` tokens occur in training; all others are one event, the unknown word.  ``base_score`` is the log10 probability by
    word counts plus one, ``score`` that of this model.  Null and empty texts have their end only.  Without training rows each token is unknown, with probability one.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), utf8(text).alias("text"))
    blocks = stored(_token_blocks(rows), "pitman-yor-tokens")
    tokens = blocks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    buckets = max(128, tokens // _BUCKET_TOKENS)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes, lengths = _unpacked(row["words"], "u8"), _unpacked(row["lengths"], "i8")
                word, context, pair = _pairs(_unpacked(row["tokens"], "i4"), lengths, hashes)
                count = np.bincount(pair[np.repeat(row["training"], lengths)], minlength=len(word))
                bucket = _buckets_of(hashes, buckets)
                used, runs = np.unique(word, return_counts=True)
                ends = np.cumsum(runs)
                cuts = np.flatnonzero(np.diff(bucket[used], prepend=-1, append=buckets))
                out = []
                for a, b in zip(cuts, cuts[1:]):
                    entries = slice(ends[a] - runs[a], ends[b - 1])
                    out.append({"bucket": int(bucket[used[a]]), "block": row["block"], "words": _packed(hashes[used[a:b]]), "runs": _packed(runs[a:b].astype("i4")),
                                "contexts": _packed(_contexts_of(hashes)[context[entries]]), "counts": _packed(count[entries].astype("i8"))})
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("words", pa.binary()), ("runs", pa.binary()), ("contexts", pa.binary()), ("counts", pa.binary())]))

    # Asked twice, to learn and to score: counting pairs again is cheaper than keeping them on disk meanwhile.
    asked = blocks.select("block", "training", "lengths", "tokens", "words").mapInArrow(
        ask, "bucket bigint, block bigint, words binary, runs binary, contexts binary, counts binary")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bucket's training pairs with their summed counts and a first seating."""
        word, context, count = (np.empty(0, k) for k in ("u8", "u8", "i8"))
        bucket = None
        for batch in batches:
            for row in batch.to_pylist():
                bucket = row["bucket"]
                new = _unpacked(row["counts"], "i8")
                seen = new > 0
                word = np.concatenate([word, np.repeat(_unpacked(row["words"], "u8"), _unpacked(row["runs"], "i4"))[seen]])
                context = np.concatenate([context, _unpacked(row["contexts"], "u8")[seen]])
                count = np.concatenate([count, new[seen]])
                order = np.lexsort((context, word))
                word, context, count = word[order], context[order], count[order]
                starts = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (context[1:] != context[:-1]))) if len(word) else np.empty(0, np.int64)
                word, context, count = word[starts], context[starts], np.add.reduceat(count, starts) if len(starts) else count
        yield _state(bucket, word, context, count, np.ones((1, len(count)), np.int64))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A bucket's customers and tables of each context, for the bucket of the context."""
        for batch in batches:
            for row in batch.to_pylist():
                _, context, count, tables = _opened(row)
                contexts, sums, _ = _summed(context, np.vstack([count, tables]))
                bucket = _buckets_of(contexts << np.uint64(24), buckets)
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
                out = [{"bucket": int(bucket[a]), "sender": row["bucket"], "contexts": _packed(contexts[a:b]),
                        "sums": _packed(sums[:, a:b].astype("i8"))} for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_pylist(out, schema=_SUMS)

    def add(reply: bool):
        """Totals of a bucket's contexts: in one row, or the part of each sender."""

        def total(sent: pa.Table) -> pa.Table:
            rows = sent.to_pylist()
            parts = [_unpacked(r["contexts"], "u8") for r in rows]
            contexts, sums, number = _summed(np.concatenate(parts), np.hstack([_unpacked(r["sums"], "i8").reshape(-1, len(p)) for r, p in zip(rows, parts)]))
            sums = sums.astype("i8")
            if not reply:
                return pa.Table.from_pylist([{"bucket": rows[0]["bucket"], "sender": None, "contexts": _packed(contexts), "sums": _packed(sums)}], schema=_SUMS)
            ends = np.cumsum([len(p) for p in parts])
            return pa.Table.from_pylist([{"bucket": r["sender"], "sender": r["bucket"], "contexts": r["contexts"], "sums": _packed(sums[-1, number[end - len(p):end]])}
                                         for r, p, end in zip(rows, parts, ends)], schema=_SUMS)

        return total

    def context_totals(state: DataFrame, reply: bool) -> DataFrame:
        return state.mapInArrow(send, _SUMS_KIND).groupBy("bucket").applyInArrow(add(reply), _SUMS_KIND)

    def reseat(rounds: int, kept: int, totals: "_Totals"):
        """Rounds of sampling over each bucket's words, of which the last ones are kept; restaurants have the totals of the state before."""

        def sweep(seating: pa.Table, replies: pa.Table) -> pa.Table:
            row, replies = seating.to_pylist()[0], replies.sort_by("sender").to_pylist()
            word, context, count, tables = _opened(row)
            tables, drawn = tables[-1].copy(), []
            if replies:
                contexts, sums = (np.concatenate([_unpacked(r[name], kind) for r in replies]) for name, kind in (("contexts", "u8"), ("sums", "i8")))
                tables_of = sums[np.searchsorted(contexts, context)]
            else:
                tables_of = tables
            number = np.unique(word, return_inverse=True)[1]
            random = np.random.default_rng([rounds, row["bucket"]])
            for _ in range(rounds):
                elsewhere = np.bincount(number, weights=tables)[number] - tables if len(tables) else tables
                tables = seat(count, elsewhere, np.maximum(tables_of - tables, 0), totals.tables[-1], totals.discount,
                              strength, totals.parent_discount, parent_strength, random)
                drawn.append(tables)
            return pa.Table.from_batches([_state(row["bucket"], word, context, count, np.array(drawn[-kept:]))])

        return sweep

    state = stored(asked.groupBy("bucket").applyInArrow(merge, _STATE), "pitman-yor-seating")
    for rounds, kept in ((sweeps, 1), (samples, samples)):
        replies = context_totals(state, True)
        before, state = state, stored(state.groupBy("bucket").cogroup(replies.groupBy("bucket")).applyInArrow(reseat(rounds, kept, _totals(state)), _STATE), "pitman-yor-seating")
        discard(before)
    totals = _totals(state)
    seated = state.drop("totals").join(context_totals(state, False).select("bucket", F.col("contexts").alias("own_contexts"), "sums"), "bucket", "left")

    def answer(questions: pa.Table, seating: pa.Table) -> pa.Table:
        """For each block: what its pairs have at their tables, and its words' training counts, customers in the parent and totals as contexts."""
        seating = seating.to_pylist()[0]
        word, context, count, tables = _opened(seating)
        distinct, sums, number = _summed(word, np.vstack([count, tables]))
        sums = sums if len(distinct) else np.empty((1 + samples, 0))
        contexts, place = np.unique(context, return_inverse=True)
        keys, here = number * len(contexts) + place, count - totals.discount * tables.mean(axis=0)
        own = _unpacked(seating["own_contexts"], "u8") if seating["own_contexts"] else np.empty(0, "u8")
        own_sums = _unpacked(seating["sums"], "i8").reshape(1 + samples, -1) if len(own) else np.empty((1 + samples, 0), "i8")
        rows = []
        for row in questions.to_pylist():
            words, runs = _unpacked(row["words"], "u8"), _unpacked(row["runs"], "i4")
            at, known = _found(distinct, words)
            of, seen = _found(contexts, _unpacked(row["contexts"], "u8"))
            entry, met = _found(keys, np.where(seen & np.repeat(known, runs), np.repeat(at, runs) * len(contexts) + of, -1))
            rows.append({"block": row["block"], "bucket": row["bucket"], "here": _packed(_taken(here[None], entry, met).astype("f4")),
                         "words": _packed(np.vstack([_taken(sums, at, known), _taken(own_sums, *_found(own, _contexts_of(words)))]).T.astype("i8"))})
        return pa.Table.from_pylist(rows, schema=pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("here", pa.binary()), ("words", pa.binary())]))

    answers = stored(asked.drop("counts").groupBy("bucket").cogroup(seated.groupBy("bucket")).applyInArrow(
        answer, "block bigint, bucket bigint, here binary, words binary"), "pitman-yor-answers")
    discard(state)

    def add_up(block: pa.Table, answered: pa.Table) -> pa.Table:
        row, answered = block.drop(["doc_ids"]).to_pylist()[0], answered.sort_by("bucket")
        tokens, lengths = _unpacked(row["tokens"], "i4"), _unpacked(row["lengths"], "i8")
        word, context, pair = _pairs(tokens, lengths, _unpacked(row["words"], "u8"))
        here = np.concatenate([_unpacked(x, "f4") for x in answered["here"].to_pylist()]).astype(np.float64)
        columns = np.concatenate([_unpacked(x, "i8").reshape(-1, 2 + 2 * samples) for x in answered["words"].to_pylist()]).T
        counts, parents, customers, tables = columns[0], totals.parent(columns[1:1 + samples], parent_strength), columns[1 + samples], columns[2 + samples:]
        for p, t in zip(parents, tables):
            here += (strength + totals.discount * t[context]) * p[word] / samples
        scores = np.log10(here / (strength + customers[context]))
        base = np.log10((counts + 1) / (totals.customers + totals.distinct + 1))
        starts = np.cumsum(lengths) - lengths
        return pa.table({"doc_id": block["doc_ids"].combine_chunks().flatten(), "training": row["training"], "n_tokens": lengths,
                         "n_known": np.add.reduceat((counts > 0)[tokens].astype(np.int64), starts), "train_tokens": np.full(len(lengths), int(totals.customers)),
                         "base_score": np.add.reduceat(base[tokens], starts), "score": np.add.reduceat(scores[pair], starts)})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return blocks.select("block", "doc_ids", "training", "lengths", "tokens", "words").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        add_up, f"doc_id {kind}, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


_STATE = "bucket bigint, words binary, contexts binary, counts binary, tables binary, totals array<double>"
_SUMS = pa.schema([("bucket", pa.int64()), ("sender", pa.int64()), ("contexts", pa.binary()), ("sums", pa.binary())])
_SUMS_KIND = "bucket bigint, sender bigint, contexts binary, sums binary"


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of wanted values in sorted keys, and which of them are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _taken(values: np.ndarray, at: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Columns of values, zero where there is none."""
    return np.where(there, values[:, at], 0) if values.shape[1] else np.zeros((len(values), len(at)))


def _state(bucket: int, word: np.ndarray, context: np.ndarray, count: np.ndarray, tables: np.ndarray) -> pa.RecordBatch:
    """A bucket's pairs with one or more sampled numbers of tables, and its share of the model's totals."""
    distinct, sent, _ = _summed(word, tables)
    totals = [len(distinct), (count == 1).sum(), (count == 2).sum(), (sent[-1] == 1).sum(), (sent[-1] == 2).sum(), count.sum(), *tables.sum(axis=1)]
    return pa.RecordBatch.from_pydict({"bucket": [bucket], "words": [_packed(word)], "contexts": [_packed(context)], "counts": [_packed(count.astype("i8"))],
                                       "tables": [_packed(tables.astype("i8"))], "totals": [[float(t) for t in totals]]})


def _opened(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    count = _unpacked(row["counts"], "i8")
    tables = _unpacked(row["tables"], "i8")
    return _unpacked(row["words"], "u8"), _unpacked(row["contexts"], "u8"), count, tables.reshape(-1, len(count)) if len(count) else np.empty((1, 0), np.int64)


class _Totals:
    """Words, customers and tables of all restaurants together, the tables by sample."""

    def __init__(self, sums: list[float]):
        self.distinct, once, twice, parent_once, parent_twice, self.customers, *self.tables = sums
        self.discount, self.parent_discount = _discount(once, twice), _discount(parent_once, parent_twice)

    def parent(self, customers: np.ndarray, strength: float) -> np.ndarray:
        """The parent's probabilities of words by sample; those without customers there are the unknown word."""
        everyone = np.array(self.tables)[:, None] + strength
        return np.where(customers > 0, customers - self.parent_discount, strength + self.parent_discount * self.distinct) / everyone


def _totals(state: DataFrame) -> _Totals:
    sums = state.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()
    return _Totals([r["sum"] for r in sums] or [0.0] * 7)


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them; perplexity is ``10 ** (-score / n_tokens)``."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_texts(read_table(spark, data_dir, "documents"), ~F.coalesce(held_out, F.lit(False)))
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
