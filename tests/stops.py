"""Fault injection helper that simulates a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from freightloom.sources.outputs import Output


@contextmanager
def stopped_before_publishing(after: int = 0) -> Iterator[None]:
    """Allow ``after`` publishes, then fail the job with its next files written but unpublished."""
    original_publish = Output.publish
    allowed_calls = iter(range(after))

    def publish_or_raise(output: Output) -> None:
        if next(allowed_calls, None) is None:
            raise OSError("simulated stop")
        original_publish(output)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Output, "publish", publish_or_raise)
        yield
