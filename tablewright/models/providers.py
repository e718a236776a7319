"""Model client interfaces and a provider fallback chain with retries."""

import datetime as dt
import secrets
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache

DEFAULT_MAX_TOKENS = 4096


@dataclass(frozen=True)
class Request:
    """A single model request. ``attachment`` holds an image or PDF for a vision model."""

    prompt: str
    system: str = ""
    temperature: float = 0.0
    max_tokens: int = DEFAULT_MAX_TOKENS
    model_name: str | None = None
    attachment: bytes | None = None
    media_type: str | None = None


@dataclass(frozen=True)
class Reply:
    """A model reply and its token usage. ``truncated`` is true if it was cut off at the request's ``max_tokens``."""

    content: str
    input_tokens: int = 0
    output_tokens: int = 0
    model_name: str | None = None
    truncated: bool = False

    def __post_init__(self):
        # Raising here fails one request; a value that Arrow cannot serialize would fail the whole task.
        if not isinstance(self.content, str):
            raise ValueError("the reply has no text")
        self.content.encode()


# A client returns the reply to a request or raises an exception.
Client = Callable[[Request], Reply]

# Returns an error message for an invalid reply, or None for a valid one.
ReplyValidator = Callable[[Reply], str | None]


def check_truncation(reply: Reply) -> str | None:
    """Return an error message if the reply was truncated, otherwise None."""
    return "the reply was cut off" if reply.truncated else None


@dataclass(frozen=True)
class Provider:
    """A named model provider. ``connect`` is called on the executors, once per task that needs a client."""

    name: str
    connect: Callable[[], Client]
    takes_images: bool = True


@dataclass(frozen=True)
class FallbackChain:
    """Providers in fallback order, with retry and concurrency settings."""

    providers: Sequence[Provider]
    retries: int = 0
    retry_seconds: float = 1.0
    concurrency: int = 1

    def open(self) -> Callable[..., list[dict]]:
        """Return a function that sends one request, recording provider errors instead of raising them.

        The function returns a call record for every reply, since each is billed, plus one for any failures
        not followed by a reply. Only a valid reply has ``content``, and it is always the last record.
        """
        get_client = cache(lambda index: self.providers[index].connect())
        return lambda request, validator=check_truncation: self._answer(
            request, get_client, validator
        )

    def map(self, func: Callable, items: Sequence) -> list:
        """Apply ``func`` to each item using up to ``concurrency`` threads, preserving input order."""
        if self.concurrency == 1:
            return list(map(func, items))
        with ThreadPoolExecutor(self.concurrency) as pool:
            return list(pool.map(func, items))

    def _answer(
        self,
        request: Request,
        get_client: Callable[[int], Client],
        validator: ReplyValidator,
    ) -> list[dict]:
        calls, errors = [], []

        def record_call(**fields) -> None:
            calls.append(
                {"call_id": secrets.randbits(63), "called_at": called_at, **fields}
            )

        for index, provider in enumerate(self.providers):
            for retry in range(self.retries + 1):
                if retry:
                    time.sleep(self.retry_seconds * retry)
                called_at, start_time = dt.datetime.now(dt.UTC), time.perf_counter()
                try:
                    reply = get_client(index)(request)
                except Exception as error:
                    errors.append(f"{provider.name}: {type(error).__name__}: {error}")
                    continue
                latency_ms = (time.perf_counter() - start_time) * 1000
                record_call(
                    provider=provider.name,
                    latency_ms=latency_ms,
                    attempts=len(errors) + 1,
                    **vars(reply),
                )
                errors.clear()
                if not (validation_error := validator(reply)):
                    return calls
                # Skip retries: the same provider would most likely return the same invalid reply.
                calls[-1].update(
                    content=None, error_text=f"{provider.name}: {validation_error}"
                )
                break
        if errors:
            record_call(attempts=len(errors), error_text="; ".join(errors))
        return calls
