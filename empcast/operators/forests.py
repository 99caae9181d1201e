"""Many saved forests applied in one pass over the rows.

``PipelineModel.transform`` adds one plan branch, and one scan, per model. Here the trees of every model are read
from the registry as plain arrays and sent to the tasks, which walk all trees of a forest for a whole Arrow
batch at a time. Votes are added up in the order MLlib uses, so predictions are the same to the last tie.

Models are packed by tasks and stay packed until a batch needs them, so the memory for many models is some ten
kilobytes each, whatever the number of rows.
"""

from __future__ import annotations

import functools
import pickle
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from empcast import schemas
from empcast.functions import typing as TY
from empcast.session import path_exists
from empcast.sources import registry as RG

#: Predictions that a task holds at once when every model scores every row, at a byte each, and how many it passes on together.
HELD_PREDICTIONS, SENT_PREDICTIONS = 10_000_000, 500_000

#: The encoded numbers of a survey row, in the order in which tasks receive them.
NUMBERS = ["Age_numeric", *schemas.NUMERIC_FEATURES]


@dataclass
class Forest:
    """One model: category indices per column, and the nodes of all its trees in one numbering.

    Leaves point to themselves. ``members`` says for each category whether it goes left, from ``first`` of a node
    on, and after them the same for values that are no category; nodes that split a number have ``first`` -1 and
    use ``threshold``. ``arity`` is the number of categories of each feature, 0 for numbers.
    """

    categories: list[dict[str, int]]
    unseen: list[int]
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    first: np.ndarray
    members: np.ndarray
    children: np.ndarray
    votes: np.ndarray
    depth: int
    arity: np.ndarray

    def votes_for(self, features: np.ndarray) -> np.ndarray:
        """The votes for each class in each row of ``features``, as MLlib's forest adds them.

        Every node is asked for all rows at once, column by column, which is much faster than a walk of each row.
        """
        columns = np.ascontiguousarray(features.T)
        feature, threshold, first, children = (a.tolist() for a in (self.feature, self.threshold, self.first, self.children))
        category_of = functools.cache(lambda i: np.nan_to_num(columns[i]).astype(np.int64))

        def leaves(node: int) -> np.ndarray | np.int32:
            left, right = children[node]
            if left == node:
                return np.int32(node)
            if first[node] < 0:
                goes_left = columns[feature[node]] <= threshold[node]
            else:
                goes_left = self.members[first[node]:].take(category_of(feature[node]), mode="clip")
            at_left, at_right = leaves(left), leaves(right)
            return (at_left - at_right) * goes_left + at_right  # what np.where gives, in a quarter of the time

        votes = np.zeros((len(features), self.votes.shape[1]))
        for root in self.roots.tolist():
            votes += self.votes.take(leaves(root), axis=0)
        return votes

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The class of each row of ``features``, as MLlib's forest gives it."""
        return self.votes_for(features).argmax(axis=1).astype(float)

    def fitting(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors built elsewhere, cut to the forest's features, with one index for all values that are no category."""
        features = vectors[:, :len(self.arity)].copy()
        for i in np.flatnonzero(self.arity):
            own = features[:, i]
            features[~((own >= 0) & (own < self.arity[i]) & (own == np.floor(own))), i] = self.arity[i]
        return features


class Forests(Mapping[int, Forest]):
    """Forests by model id, in ascending order, each unpacked only when it is taken."""

    def __init__(self, packed: dict[int, bytes]) -> None:
        self.packed = dict(sorted(packed.items()))
        self._sent: Broadcast | None = None

    def __getitem__(self, model_id: int) -> Forest:
        return _unpack(self.packed[model_id])

    def __iter__(self) -> Iterator[int]:
        return iter(self.packed)

    def __len__(self) -> int:
        return len(self.packed)

    def sent(self, spark: SparkSession) -> Broadcast:
        """The packed forests, sent to the tasks of all jobs once."""
        if self._sent is None:
            self._sent = spark.sparkContext.broadcast(self.packed)
        return self._sent


def _pack(forest: Forest) -> bytes:
    return zlib.compress(pickle.dumps(forest, pickle.HIGHEST_PROTOCOL), 1)


def _unpack(packed: bytes) -> Forest:
    return pickle.loads(zlib.decompress(packed))


def _forest(nodes: pd.DataFrame, labels: list[list[str | None]]) -> Forest:
    """Build a forest from the rows that MLlib saved, in order of tree and node."""
    starts = np.flatnonzero(nodes["id"].to_numpy() == 0)
    start = np.repeat(starts, np.diff([*starts, len(nodes)]))
    own = np.arange(len(nodes))
    children = nodes[["leftChild", "rightChild"]].to_numpy()
    children = np.where(children < 0, own[:, None], children + start[:, None])
    feature, sizes = nodes["featureIndex"].to_numpy(), nodes["numCategories"].to_numpy()
    first, threshold, members = np.full(len(nodes), -1), np.zeros(len(nodes)), [np.zeros(1, bool)]
    arity = np.zeros(len(schemas.FEATURE_COLUMNS), int)
    used = 1
    for i, split in enumerate(nodes["leftCategoriesOrThreshold"]):
        if sizes[i] > 0:
            goes_left = np.zeros(sizes[i] + 1, bool)
            goes_left[np.array(split, int)] = True
            goes_left[-1] = len(split) > sizes[i] // 2  # what is no category goes with the larger side
            first[i], used = used, used + len(goes_left)
            members.append(goes_left)
            arity[feature[i]] = sizes[i]
        elif feature[i] >= 0:
            threshold[i] = split[0]
    stats = np.array(nodes["impurityStats"].tolist(), float)
    total = stats.sum(axis=1, keepdims=True)
    depth = np.zeros(len(nodes), int)
    for i in range(len(nodes)):  # children follow their parent
        if children[i, 0] != i:
            depth[children[i]] = depth[i] + 1
    return Forest([{v: i for i, v in enumerate(column) if v is not None} for column in labels], [len(c) for c in labels],
                  starts, np.maximum(feature, 0), threshold, first, np.concatenate(members), children,
                  np.divide(stats, total, out=np.zeros_like(stats), where=total != 0), int(depth.max()), arity)


def load_forests(spark: SparkSession, registry_dir: str) -> Forests:
    """Every current model of a registry by id. A model whose folder is gone counts as not found."""
    current = RG.readable_saves(RG.read_catalog(spark, registry_dir)).select("model_id", "path").collect()
    return read_forests(spark, {r["path"]: r["model_id"] for r in current if path_exists(spark, r["path"])})


def read_forests(spark: SparkSession, paths: dict[str, int]) -> Forests:
    """The models saved in the folders ``paths``, by the ids given there, in two reads for all of them together."""
    saves = {path.rsplit("/", 1)[1]: (model_id, path) for path, model_id in paths.items()}
    if not saves:
        return Forests({})

    def stage(pattern: str, *columns: str | Column) -> DataFrame:
        save = F.regexp_extract("_metadata.file_path", "/([0-9a-f]{32})/stages/", 1).alias("save")
        return spark.read.parquet(*(f"{path}/stages/{pattern}/data" for _, path in saves.values())).select(*columns, save)

    def pack(encoders: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        labels = encoders.sort_values("place")["labels"]  # one encoder per category column, in their order
        forest = _forest(nodes.sort_values(["treeID", "id"], ignore_index=True), [list(own) for own in labels])
        return pd.DataFrame({"save": nodes["save"][:1], "forest": [_pack(forest)]})

    place = F.regexp_extract("_metadata.file_path", "/stages/([0-9]+)_", 1).cast("int").alias("place")
    encoders = stage("*_strIdx_*", F.flatten("labelsArray").alias("labels"), place)
    nodes = stage("*_RandomForestClassifier_*", "treeID", "nodeData").select("save", "treeID", "nodeData.*").select("*", "split.*")
    packed = (encoders.groupBy("save").cogroup(nodes.drop("split").groupBy("save"))
              .applyInPandas(pack, "save string, forest binary").collect())
    return Forests({saves[r["save"]][0]: bytes(r["forest"]) for r in packed})


def _survey_inputs() -> list[Column]:
    """The columns of typed survey rows that ``_encoder`` reads."""
    return [TY.age_flag("Age").cast("double").alias("Age_numeric"),
            *(F.col(c).cast("double").alias(c) for c in schemas.NUMERIC_FEATURES), *map(F.col, schemas.CATEGORY_COLUMNS)]


class _Encoder:
    """The survey rows of one batch, turned into the features of any forest.

    Each model encodes the categories with its own vocabulary; values outside it, null or '' take one extra index.
    """

    order = [[*NUMBERS, *(f"{c}_index" for c in schemas.CATEGORY_COLUMNS)].index(c) for c in schemas.FEATURE_COLUMNS]

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.known = [batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in NUMBERS]
        texts = [batch.column(c).dictionary_encode() for c in schemas.CATEGORY_COLUMNS]
        self.values = [t.dictionary.to_pylist() for t in texts]
        self.places = [t.indices.fill_null(len(v)).to_numpy() for t, v in zip(texts, self.values)]

    def features(self, forest: Forest) -> np.ndarray:
        indices = [np.array([*(own.get(v, unseen) for v in named), unseen], float)[place] for own, unseen, named, place
                   in zip(forest.categories, forest.unseen, self.values, self.places)]
        return np.stack([*self.known, *indices], axis=1)[:, self.order]


def predict_all(rows: DataFrame, forests: Mapping[int, Forest], key: str) -> DataFrame:
    """``key`` of each typed survey row and ``predictions``, one per forest in order of model id."""
    if not isinstance(forests, Forests):
        forests = Forests({model_id: _pack(forest) for model_id, forest in forests.items()})
    sent = forests.sent(rows.sparkSession)
    schema = T.StructType([rows.schema[key], T.StructField("predictions", T.ArrayType(T.DoubleType()))])
    step, part = (max(1, most // max(1, len(forests))) for most in (HELD_PREDICTIONS, SENT_PREDICTIONS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                encoder = _Encoder(batch)
                found = np.empty((len(sent.value), batch.num_rows), np.int8)  # MLlib tells at most 100 classes apart
                for i, packed in enumerate(sent.value.values()):
                    forest = _unpack(packed)
                    found[i] = forest.predict(encoder.features(forest))
                for at in range(0, batch.num_rows, part):
                    own = found[:, at:at + part].T.astype(float)
                    offsets = pa.array(np.arange(len(own) + 1) * own.shape[1], pa.int32())
                    yield pa.RecordBatch.from_arrays([batch.column(key).slice(at, part), pa.ListArray.from_arrays(offsets, pa.array(own.ravel()))],
                                                     [key, "predictions"])

    return rows.select(key, *_survey_inputs()).mapInArrow(run, schema)


def _score(rows: DataFrame, forests: Forests, keep: list[str], model_col: str, inputs: list[Column], encoder) -> DataFrame:
    """``keep`` and the model's id, ``probability``, ``prediction`` and ``employment_label`` of each row, in one pass.

    ``encoder(batch)`` gives the features of a batch for a forest. Rows naming a model not in ``forests`` give no row.
    Each task takes its rows by model, so it unpacks a forest once and applies it to many rows at a time.
    """
    sent = forests.sent(rows.sparkSession)
    kept = [F.col(c) for c in dict.fromkeys([*keep, model_col])]
    given = (rows.where(F.col(model_col).isin(list(forests))) if forests else rows.where(F.lit(False))).select(
        F.struct(*kept).alias("_kept"), F.col(model_col).cast("int").alias("_model"), *inputs).sortWithinPartitions("_model")
    schema = T.StructType([given.schema["_kept"], T.StructField("probability", T.ArrayType(T.DoubleType())),
                           T.StructField("prediction", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest_of = functools.lru_cache(maxsize=16)(lambda model_id: _unpack(sent.value[model_id]))
        for batch in batches:
            if not batch.num_rows:
                continue
            models = batch.column("_model").to_numpy()
            order = np.argsort(models, kind="stable")
            shares, classes = [], []
            for own in np.split(order, np.flatnonzero(np.diff(models[order])) + 1):
                forest = forest_of(int(models[own[0]]))
                votes = forest.votes_for(encoder(batch.take(pa.array(own)))(forest))
                total = votes.sum(axis=1, keepdims=True)
                share = np.divide(votes, total, out=votes.copy(), where=total != 0)
                shares.append(pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * share.shape[1], pa.int32()), pa.array(share.ravel())))
                classes.append(votes.argmax(axis=1).astype(float))
            yield pa.RecordBatch.from_arrays([batch.column("_kept").take(pa.array(order)), pa.concat_arrays(shares),
                                              pa.array(np.concatenate(classes))], schema.names)

    return given.mapInArrow(run, schema).select("_kept.*", "probability", "prediction",
                                                TY.employment_label("prediction").alias("employment_label"))


def score(rows: DataFrame, forests: Forests, keep: list[str], model_col: str = "model_id") -> DataFrame:
    """Typed survey rows, each scored by the model that ``model_col`` names through that model's own encoders."""
    return _score(rows, forests, keep, model_col, _survey_inputs(), lambda batch: _Encoder(batch).features)


def score_vectors(rows: DataFrame, forests: Forests, keep: list[str], model_col: str = "model_id",
                  features_col: str = "features") -> DataFrame:
    """Feature vectors of one length, each scored by the bare forest of the model that ``model_col`` names."""
    def encoder(batch: pa.RecordBatch):
        vectors = batch.column("_vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        return lambda forest: forest.fitting(vectors)

    return _score(rows, forests, keep, model_col, [F.col(features_col).alias("_vector")], encoder).drop("probability")


def count_label(label: str) -> Column:
    """How many of a row's ``predictions`` mean ``label``."""
    return F.size(F.filter("predictions", lambda p: TY.employment_label(p) == label)).cast("int")
