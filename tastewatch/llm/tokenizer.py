"""Loading a tokenizer and broadcasting it to executors."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from tastewatch.llm.kernels import broadcast
from tastewatch.llm.kernels.encoding import Encoder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizers`` JSON file and the EOS token id appended to every document. No other special tokens are added."""

    path: str | os.PathLike
    end_id: int

    @classmethod
    def named(cls, name: str, end_id: int) -> TokenizerFile:
        """Resolve ``name`` in the directory given by the ``TOKENIZER_DIR`` environment variable."""
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
            )
        return cls(Path(os.environ[TOKENIZER_DIR_ENV_VAR], name), end_id)

    def broadcast(self, spark: SparkSession) -> Broadcast[Encoder]:
        """Broadcast an encoder that each worker caches across tasks. Executors do not need access to the file."""
        return broadcast(
            spark, Encoder(Path(self.path).read_text(encoding="utf-8"), self.end_id)
        )
