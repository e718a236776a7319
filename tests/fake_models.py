"""Fake model providers for tests."""

import uuid
from collections.abc import Callable
from pathlib import Path

from tablewright.models.providers import Provider, Reply, Request


def constant_provider(content: str) -> Provider:
    """Return a provider that gives the same reply to every request."""
    return Provider("scripted", lambda: lambda request: Reply(content))


def unavailable_provider() -> Provider:
    """Return a provider that raises ``ConnectionError`` on connect."""

    def connect():
        raise ConnectionError("service unavailable")

    return Provider("down", connect)


def record_prompts(
    provider: Provider, log_dir: Path
) -> tuple[Provider, Callable[[], list[str]]]:
    """Return a recording wrapper for ``provider`` and a function that lists its prompts from all worker processes."""

    def recording_client(request: Request) -> Reply:
        (log_dir / f"{uuid.uuid4()}.prompt").write_text(
            request.prompt, encoding="utf-8"
        )
        return provider.connect()(request)

    return Provider(provider.name, lambda: recording_client), lambda: [
        path.read_text("utf-8") for path in log_dir.glob("*.prompt")
    ]
