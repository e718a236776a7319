"""Provider for hosted or on-premises services that implement the chat completions API."""

import base64
import json
import os
import urllib.request

from tablewright.models.providers import Client, Provider, Reply, Request


def chat_provider(
    name: str,
    base_url: str,
    model_name: str,
    api_key_env_var: str | None = None,
    timeout_seconds: float = 120.0,
    supports_images: bool = True,
) -> Provider:
    """Create a provider that posts to ``<base_url>/chat/completions``.

    ``api_key_env_var`` names the environment variable that holds the API key on the executors, so the key
    is never serialized into a task or a query plan.
    """

    def connect() -> Client:
        url = f"{base_url.rstrip('/')}/chat/completions"
        headers = {"Content-Type": "application/json"}
        if api_key_env_var:
            headers["Authorization"] = f"Bearer {os.environ[api_key_env_var]}"

        def client(request: Request) -> Reply:
            body = json.dumps(_build_payload(request, model_name)).encode()
            http_request = urllib.request.Request(url, body, headers)
            with urllib.request.urlopen(
                http_request, timeout=timeout_seconds
            ) as response:
                completion = json.load(response)
            usage = completion.get("usage") or {}
            choice = completion["choices"][0]
            token_counts = usage.get("prompt_tokens", 0), usage.get(
                "completion_tokens", 0
            )
            truncated = choice.get("finish_reason") == "length"
            return Reply(
                choice["message"]["content"],
                *token_counts,
                completion.get("model"),
                truncated,
            )

        return client

    return Provider(name, connect, supports_images)


def _build_payload(request: Request, default_model: str) -> dict:
    content = request.prompt
    if request.attachment is not None:
        data_url = f"data:{request.media_type or 'image/png'};base64,{base64.b64encode(request.attachment).decode()}"
        file_part = {
            "type": "file",
            "file": {"filename": "document.pdf", "file_data": data_url},
        }
        image_part = {"type": "image_url", "image_url": {"url": data_url}}
        content = [
            file_part if request.media_type == "application/pdf" else image_part,
            {"type": "text", "text": content},
        ]
    system_messages = (
        [{"role": "system", "content": request.system}] if request.system else []
    )
    return {
        "model": request.model_name or default_model,
        "messages": [*system_messages, {"role": "user", "content": content}],
        "temperature": request.temperature,
        "max_tokens": request.max_tokens,
    }
