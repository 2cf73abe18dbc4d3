"""Base classes and mixins for the library's ``pyspark.ml`` stages."""

from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from secondcart.filesystem import join_path


def declare_param(name: str, doc: str) -> Param:
    """Declare a parameter of a stage."""
    return Param(Params._dummy(), name, doc)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that accepts its params as keyword arguments and persists them when saved."""

    defaults: dict = {}

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)


class ColumnStage(Stage, HasInputCols, HasOutputCols):
    """A stage that maps ``inputCols`` to ``outputCols``, overwriting the inputs by default."""

    def column_pairs(self) -> list[tuple[str, str]]:
        """Return the (input column, output column) pairs."""
        output_cols = (
            self.getOutputCols()
            if self.isDefined(self.outputCols)
            else self.getInputCols()
        )
        return list(zip(self.getInputCols(), output_cols, strict=True))

    def column_params(self) -> dict[str, list[str]]:
        """Return the ``inputCols`` and ``outputCols`` params to pass to the fitted model."""
        pairs = self.column_pairs()
        return {
            "inputCols": [pair[0] for pair in pairs],
            "outputCols": [pair[1] for pair in pairs],
        }


class HasRowCount(Params):
    """Mixin for stages that accept a precomputed training row count to avoid recounting."""

    rowCount = declare_param("rowCount", "the number of training rows, if it is known")

    def known_rows(self) -> int | None:
        """Return the training row count, or ``None`` if it was not provided."""
        return (
            self.getOrDefault(self.rowCount) if self.isDefined(self.rowCount) else None
        )


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(join_path(path, "table"))


class _TableReader(DefaultParamsReader):
    def load(self, path: str):
        model = super().load(path)
        model.table = self.sparkSession.read.parquet(join_path(path, "table"))
        return model


class TableStage(Stage):
    """A fitted stage whose state grows with the data and is therefore kept in a ``table``."""

    def __init__(self, table: DataFrame | None = None, **params):
        super().__init__(**params)
        self.table = table

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)
