"""Resume an interrupted run by skipping its completed stages."""

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources import files

log = logging.getLogger(__name__)

_GLOB_CHARACTERS = re.compile(r"[][{}*?\\]")


def input_fingerprint(*inputs: DataFrame) -> str:
    """Return a hash that changes when an input file is added, removed or rewritten.

    Only file metadata is read. If no input is backed by files, the result is random and never
    matches an earlier run.
    """
    uris = {uri for df in inputs for uri in df.inputFiles()}
    if not uris:
        return uuid.uuid4().hex
    paths = [_GLOB_CHARACTERS.sub(r"\\\g<0>", unquote(uri)) for uri in uris]
    listing = inputs[0].sparkSession.read.format("binaryFile").load(paths)
    return str(
        listing.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )


class ResumableRun:
    """A sequence of stages, each of which writes a marker file once its output is complete.

    A marker records the stage's settings, its output sizes and the run id of the previous stage.
    A stage is skipped only if all of these still match, so rerunning a stage invalidates every
    downstream stage.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._previous = None

    def stage(
        self,
        name: str,
        action: Callable[[], object],
        outputs: Sequence[str],
        **settings: str | float,
    ) -> None:
        """Run ``action`` unless already complete. It must overwrite the ``outputs`` subfolders."""

        def get_state() -> dict:
            sizes = [
                files.folder_size(self._spark, f"{self._folder}/{subdir}")
                for subdir in outputs
            ]
            return {"settings": settings, "after": self._previous, "sizes": sizes}

        marker_path = f"{self._folder}/_stages/{name}.json"
        marker = files.read_json(self._spark, marker_path)
        if marker and marker["state"] == get_state():
            log.info("Stage %s is already finished", name)
        else:
            files.write_json(self._spark, marker_path, {})
            action()
            marker = {"state": get_state(), "run": uuid.uuid4().hex}
            files.write_json(self._spark, marker_path, marker)
        self._previous = marker["run"]
