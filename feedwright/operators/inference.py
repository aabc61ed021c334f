"""Scoring rows with a saved model of any framework.

The caller says how to open the model's file; every Python worker does so once.
The model's signature lies beside it and is held on both sides: rows that are not
what it declares are refused, and so is a model that returns something else.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
from pyspark import SparkFiles
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.operators.models import read_signature, save_signature
from feedwright.session import ship_package, write_marker

Predict = Callable[[np.ndarray], np.ndarray]


def _file_name(folder: str) -> str:
    """Models are told apart on the workers by the names of their files."""
    return f"{os.path.basename(folder.rstrip('/'))}.model"


def save_model_file(spark, folder: str, content: str, n_inputs: int, n_outputs: int) -> None:
    """Save a model as one text file with a signature: ``n_inputs`` floats in ``values``, ``n_outputs`` doubles in ``scores``."""
    write_marker(spark, f"{folder}/{_file_name(folder)}", content)
    save_signature(spark, folder, {"values": ["array<float>", n_inputs]}, {"scores": ["array<double>", n_outputs]})


def score_with_loader(rows: DataFrame, folder: str, load: Callable[[str], Predict], batch: int = 256) -> DataFrame:
    """Add the outputs of the model in ``folder`` to every row.

    ``load`` gets the path of the model's file on the machine and returns a function
    from a matrix of inputs to a matrix of outputs, one row each.  NaN in an output
    means that there is none, and becomes null.
    """
    spark = rows.sparkSession
    ship_package(spark)
    signature = read_signature(spark, folder)
    ((column, (kind, n_inputs)),), ((result, (_, n_outputs)),) = signature["inputs"].items(), signature["outputs"].items()
    if column not in rows.columns or rows.schema[column].dataType.simpleString() != kind:
        raise ValueError(f"the model takes a column {column} of type {kind}")
    file = _file_name(folder)
    spark.sparkContext.addFile(f"{folder}/{file}")

    def open_model() -> Predict:
        predict = load(SparkFiles.get(file))

        def checked(inputs: np.ndarray) -> np.ndarray:
            found = np.asarray(predict(inputs))
            if found.shape != (len(inputs), n_outputs) or found.dtype != np.float64:
                raise ValueError(f"the model returned {found.dtype}{list(found.shape)} instead of {n_outputs} doubles for each row")
            return found

        return checked

    score = predict_batch_udf(open_model, return_type=T.ArrayType(T.DoubleType()), batch_size=batch, input_tensor_shapes=[[n_inputs]])
    known = F.transform(score(column), lambda x: F.when(~F.isnan(x), x))
    return rows.withColumn(result, known)


def best_class(scores: str) -> Column:
    """Position from 0 of the largest score, the first on ties; null if there is none."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
