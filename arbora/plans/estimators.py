"""Exact-tree estimators and models with the ``pyspark.ml`` interface.

``ExactTreeClassifier`` (Gini or entropy) and ``ExactTreeRegressor``
(variance) fit one exact, unbinned, unpruned tree on any DataFrame with a
features column (ML vector or ARRAY<DOUBLE>) and a label column, so they drop
into a ``Pipeline`` where ``DecisionTreeClassifier`` / ``Regressor`` would.
Categorical positions and arities come from the features column's ML
attribute metadata (as written by ``VectorIndexer`` or ``VectorAssembler``
over indexed columns), or from ``categoricalFeatures``.

Sparse vectors stay sparse, in training where most positions are zero and in
scoring always.  Estimators and models are saved and loaded by themselves or with
the ``Pipeline`` they are stages of.

The fitted ``ExactTreeModel`` keeps its node table as a DataFrame;
``transform`` adds the prediction (and, for classification, the leaf's class
counts as ``rawPrediction`` and their shares as ``probability``) in one pass:
the tree travels as one broadcast row of arrays and each row walks it inside a
single SQL expression.  Input metadata is read with one aggregation; no row is
collected.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasCheckpointInterval,
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
    HasSeed,
)
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbora.functions.impurity import Impurity
from arbora.plans.inspect import leaf_regions, path_rules
from arbora.plans.grow import NODE_COLUMNS, TreeGrower, TreeParams
from arbora.plans.scoring import ModelSet
from arbora.session import sized_side
from arbora.sources.catalog import FeatureSpec


def arities_from_metadata(field: T.StructField) -> dict[int, int]:
    """Categorical positions and arities from ML attribute metadata."""
    attrs = (field.metadata or {}).get("ml_attr", {}).get("attrs", {})
    arities = {}
    for attr in attrs.get("nominal", []):
        arity = attr.get("num_vals") or len(attr.get("vals", []))
        if arity:
            arities[int(attr["idx"])] = int(arity)
    for attr in attrs.get("binary", []):
        arities[int(attr["idx"])] = 2
    return arities


def classes_from_metadata(field: T.StructField) -> int | None:
    attr = (field.metadata or {}).get("ml_attr", {})
    if attr.get("type") == "nominal":
        return int(attr.get("num_vals") or len(attr.get("vals", []))) or None
    if attr.get("type") == "binary":
        return 2
    return None


SPARSE_SHARE = 0.25  # vectors that store less of their positions are trained on as they are


def stored_features(dataset: DataFrame, column: str) -> tuple[Column, Column, Column]:
    """Indices (null for a dense row), values and size of a features column, as stored."""
    if isinstance(dataset.schema[column].dataType, VectorUDT):
        vector = F.unwrap_udt(F.col(column))
        return vector["indices"], vector["values"], F.coalesce(vector["size"], F.size(vector["values"]))
    values = F.col(column).cast("array<double>")
    return F.lit(None).cast("array<int>"), values, F.when(values.isNotNull(), F.size(values))


def feature_array(dataset: DataFrame, column: str, width: int) -> Column:
    """The features column as ARRAY<DOUBLE>, converted on the JVM side."""
    indices, values, _ = stored_features(dataset, column)
    place = lambda i: (F.array_position(indices, i) - 1).cast("int")
    filled = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.coalesce(F.get(values, place(i)), F.lit(0.0)))
    return F.when(indices.isNull(), values).otherwise(filled)


def _unknown_category(indices: Column, values: Column, position: int, arity: int) -> Column:
    """Whether a vector's categorical value is not one of 0 .. arity - 1."""
    stored = F.coalesce(F.get(values, (F.array_position(indices, F.lit(position)) - 1).cast("int")), F.lit(0.0))
    value = F.when(indices.isNull(), F.get(values, F.lit(position))).otherwise(stored)
    return value.isNull() | F.isnan(value) | (value < 0) | (value >= arity) | (value != F.floor(value))


class _ExactTreeParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasCheckpointInterval, HasSeed):
    maxDepth = Param(Params._dummy(), "maxDepth", "maximum depth of the tree (>= 0)",
                     typeConverter=TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins",
                    "sizes the unordered-category limit floor(log2(maxBins div 2 + 1) + 1); "
                    "continuous features are never binned", typeConverter=TypeConverters.toInt)
    minInfoGain = Param(Params._dummy(), "minInfoGain", "a split needs gain strictly above this",
                        typeConverter=TypeConverters.toFloat)
    minInstancesPerNode = Param(Params._dummy(), "minInstancesPerNode",
                                "rows each side of a split must hold", typeConverter=TypeConverters.toInt)
    impurity = Param(Params._dummy(), "impurity", "gini or entropy (classifier), variance (regressor)",
                     typeConverter=TypeConverters.toString)
    categoricalFeatures = Param(Params._dummy(), "categoricalFeatures",
                                "position -> arity; overrides the column metadata")

    leafCol = Param(Params._dummy(), "leafCol", "column for the id of the leaf a row reaches; none if empty",
                    typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(leafCol="", maxDepth=5, maxBins=32, minInfoGain=0.0, minInstancesPerNode=1,
                         checkpointInterval=10, categoricalFeatures={})

    def setFeaturesCol(self, value: str):
        return self._set(featuresCol=value)

    def setPredictionCol(self, value: str):
        return self._set(predictionCol=value)

    def setLeafCol(self, value: str):
        return self._set(leafCol=value)

    def getMaxDepth(self) -> int:
        return self.getOrDefault(self.maxDepth)

    def getImpurity(self) -> str:
        return self.getOrDefault(self.impurity)


class _ExactTreeEstimator(Estimator, _ExactTreeParams, DefaultParamsWritable, DefaultParamsReadable):
    _task = "classification"

    def _spec_and_size(self, dataset: DataFrame) -> tuple[FeatureSpec, dict]:
        field = dataset.schema[self.getFeaturesCol()]
        arities = arities_from_metadata(field)
        arities.update({int(k): int(v) for k, v in self.getOrDefault(self.categoricalFeatures).items()})
        label = F.col(self.getLabelCol()).cast("double")
        indices, values, size = stored_features(dataset, self.getFeaturesCol())
        if self._task == "classification":
            bad = label.isNull() | F.isnan(label) | (label < 0) | (label != F.floor(label))
        else:
            bad = label.isNull() | F.isnan(label) | (F.abs(label) == float("inf"))
        summary = dataset.agg(
            F.max(size).alias("width"),
            F.min(size).alias("min_width"),
            F.count_if(size.isNull()).alias("missing"),
            F.sum(F.size(values)).alias("stored"),
            F.max(label).alias("max_label"),
            F.count_if(bad).alias("bad_labels"),
            *[F.count_if(_unknown_category(indices, values, f, k)).alias(f"bad_{f}") for f, k in sorted(arities.items())],
            F.count(F.lit(1)).alias("rows"),
        ).first()
        if not summary["rows"]:
            raise ValueError("cannot fit a tree on an empty DataFrame")
        if summary["bad_labels"]:
            raise ValueError(f"{summary['bad_labels']} rows have a label this task cannot use")
        if summary["missing"] or summary["min_width"] != summary["width"]:
            raise ValueError("feature vectors differ in size or are null")
        width = int(summary["width"])
        bad_positions = [f for f in arities if not 0 <= f < width]
        if bad_positions:
            raise ValueError(f"categorical positions outside the vector: {bad_positions}")
        unknown = [f for f in sorted(arities) if summary[f"bad_{f}"]]
        if unknown:
            raise ValueError(f"features at {unknown} hold values that are not categories of theirs")
        info = {"sparse": not arities and summary["stored"] < SPARSE_SHARE * width * summary["rows"]}
        if self._task == "classification":
            declared = classes_from_metadata(dataset.schema[self.getLabelCol()])
            info["num_classes"] = max(declared or 0, int(summary["max_label"]) + 1)
        return FeatureSpec(width, arities), info

    def setLabelCol(self, value: str):
        return self._set(labelCol=value)

    def setSeed(self, value: int):
        """Accepted like other trees' seeds; this tree has no random part."""
        return self._set(seed=value)

    def setCheckpointInterval(self, value: int):
        return self._set(checkpointInterval=value)

    def setCategoricalFeatures(self, value: dict[int, int]):
        return self._set(categoricalFeatures=value)

    def setMaxDepth(self, value: int):
        return self._set(maxDepth=value)

    def setMaxBins(self, value: int):
        return self._set(maxBins=value)

    def setMinInfoGain(self, value: float):
        return self._set(minInfoGain=value)

    def setMinInstancesPerNode(self, value: int):
        return self._set(minInstancesPerNode=value)

    def setImpurity(self, value: str):
        return self._set(impurity=value)

    def _fit(self, dataset: DataFrame) -> "ExactTreeModel":
        spec, info = self._spec_and_size(dataset)
        name = self.getImpurity()
        impurity = Impurity(name, info["num_classes"]) if self._task == "classification" else Impurity(name)
        params = TreeParams(
            impurity,
            max_depth=self.getMaxDepth(),
            max_bins=self.getOrDefault(self.maxBins),
            min_info_gain=self.getOrDefault(self.minInfoGain),
            min_instances=self.getOrDefault(self.minInstancesPerNode),
        ).validate()
        y = F.col(self.getLabelCol()).cast("int" if self._task == "classification" else "double")
        if info["sparse"]:
            indices, values, _ = stored_features(dataset, self.getFeaturesCol())
            indices = F.coalesce(indices, F.sequence(F.lit(0), F.lit(spec.num_features - 1)))
            features = [indices.alias("indices"), values.alias("values")]
        else:
            features = [feature_array(dataset, self.getFeaturesCol(), spec.num_features).alias("features")]
        points = dataset.select(F.lit(0).cast("long").alias("tree"), y.alias("y"), *features)
        grower = TreeGrower(spec, params, info["sparse"], checkpoint_interval=self.getOrDefault(self.checkpointInterval))
        nodes = grower.fit(points).select(*NODE_COLUMNS, "num_categories")
        model = ExactTreeModel(nodes, self._task, spec.num_features, info.get("num_classes", 0), spec.arities)
        return self._copyValues(model)


class ExactTreeClassifier(_ExactTreeEstimator, HasProbabilityCol, HasRawPredictionCol):
    """Exact classification tree; labels are class indices 0..K-1."""

    _task = "classification"

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction",
                 probabilityCol="probability", rawPredictionCol="rawPrediction", maxDepth=5, maxBins=32,
                 minInfoGain=0.0, minInstancesPerNode=1, impurity="gini", checkpointInterval=10,
                 categoricalFeatures=None):
        super().__init__()
        self._setDefault(impurity="gini")
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)
        if self.getImpurity() not in ("gini", "entropy"):
            raise ValueError(f"classifier impurity must be gini or entropy, got {self.getImpurity()!r}")


class ExactTreeRegressor(_ExactTreeEstimator):
    """Exact regression tree with variance impurity."""

    _task = "regression"

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", maxDepth=5,
                 maxBins=32, minInfoGain=0.0, minInstancesPerNode=1, impurity="variance",
                 checkpointInterval=10, categoricalFeatures=None):
        super().__init__()
        self._setDefault(impurity="variance")
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)
        if self.getImpurity() != "variance":
            raise ValueError(f"regressor impurity must be variance, got {self.getImpurity()!r}")


class _ModelWriter(MLWriter):
    """Saves a model's parameters and facts as Spark ML does, and its nodes as a table."""

    def __init__(self, model: ExactTreeModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        model = self.model
        facts = {"task": model.task, "numFeatures": model.numFeatures, "numClasses": model.numClasses, "arities": list(model.arities.items())}
        DefaultParamsWriter.saveMetadata(model, path, self.sparkSession, {"tree": facts})
        model.nodes.write.parquet(f"{path.rstrip('/')}/nodes")


class _ModelReader(MLReader):
    def load(self, path: str) -> ExactTreeModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        facts = metadata["tree"]
        nodes = self.sparkSession.read.parquet(f"{path.rstrip('/')}/nodes")
        model = ExactTreeModel(nodes, facts["task"], facts["numFeatures"], facts["numClasses"], dict(facts["arities"]))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class ExactTreeModel(Model, _ExactTreeParams, HasProbabilityCol, HasRawPredictionCol, MLWritable, MLReadable):
    """A fitted exact tree: ``nodes`` is its node table (heap-ordered ids,
    root 1, children 2i and 2i+1)."""

    def __init__(self, nodes: DataFrame, task: str, num_features: int, num_classes: int = 0,
                 arities: dict[int, int] | None = None):
        super().__init__()
        self.nodes = nodes
        self.task = task
        self.numFeatures = num_features
        self.numClasses = num_classes
        self.arities = dict(arities or {})
        self._packed: ModelSet | None = None

    @property
    def depth(self) -> int:
        return int(self.nodes.agg(F.max("depth")).first()[0] or 0)

    @property
    def numNodes(self) -> int:
        return int(self.nodes.count())

    def _model_set(self) -> ModelSet:
        if self._packed is None:
            self._packed = ModelSet(self.stored_nodes())
        return self._packed

    def stored_nodes(self) -> DataFrame:
        """The node table in the layout of stored models, as model 0."""
        return self.nodes.select(F.lit(0).cast("long").alias("model_id"), F.lit(self.task).alias("task"), *NODE_COLUMNS, "num_categories")

    def rules(self) -> DataFrame:
        """The chain of conditions a row meets on its way to each leaf."""
        return path_rules(self.stored_nodes()).drop("model_id")

    def regions(self) -> DataFrame:
        """The values and categories that each leaf takes, per feature tested on its path."""
        return leaf_regions(self.stored_nodes()).drop("model_id")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        models = self._model_set()
        columns = dataset.columns
        indices, values, _ = stored_features(dataset, self.getFeaturesCol())
        rows = dataset.select(
            F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), F.lit(0).cast("long").alias("model_id"),
            indices.alias("_indices"), values.alias("_values"),
        )
        walked = models.walk(rows, features="_values", indices="_indices")
        out = [F.col(f"_row.`{c}`").alias(c) for c in columns]
        out.append(F.col("prediction").alias(self.getPredictionCol()))
        if self.getOrDefault(self.leafCol):
            out.append(F.col("leaf_id").alias(self.getOrDefault(self.leafCol)))
        if self.task != "classification":
            return walked.select(*out)
        spark = dataset.sparkSession
        leaves = sized_side(
            spark,
            self.nodes.filter("is_leaf").select(F.col("node_id").alias("leaf_id"), "stats", "n"),
            models.node_rows,
        )
        scored = walked.join(leaves, "leaf_id", "left")
        raw = F.col("stats").cast("array<double>")
        share = F.transform(raw, lambda c: c / F.col("n"))
        out.append(array_to_vector(raw).alias(self.getRawPredictionCol()))
        out.append(array_to_vector(share).alias(self.getProbabilityCol()))
        return scored.select(*out)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    @classmethod
    def load(cls, *where) -> ExactTreeModel:
        """Load a saved model from its path; a session may be given before it."""
        *session, path = where
        reader = cls.read()
        return (reader.session(*session) if session else reader).load(path)
