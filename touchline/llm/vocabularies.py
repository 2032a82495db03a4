"""Pretrained tokenizers, read on the driver and shipped to executors in task closures."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer


class TokenizerFile(NamedTuple):
    """The contents of a `tokenizers` .json file or of a `sentencepiece` .model file."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a tokenizer file. A bare filename is resolved against the TOKENIZER_DIR environment variable."""
        if not os.path.dirname(path):
            path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
        if not path.endswith((".json", ".model")):
            raise ValueError(
                f"{path} is neither a tokenizers .json file nor a sentencepiece .model file"
            )
        return cls(Path(path).read_bytes(), path.endswith(".model"))

    def counter(self) -> Callable[[list[str]], list[int]]:
        """Return a function that counts each text's tokens, without BOS/EOS tokens, truncation or padding."""
        if self.is_sentencepiece:
            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [len(processor.encode(text)) for text in texts]
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Encode one text at a time: the batch API starts a thread per core, but Spark allocates this task only one.
        return lambda texts: [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]
