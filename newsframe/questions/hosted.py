"""Generators backed by hosted language models."""

import json
import urllib.request

from newsframe.questions.generation import Generator


def chat_generator(
    name: str,
    url: str,
    model: str,
    api_key: str | None,
    timeout: float = 60,
    calls_per_task: int = 4,
) -> Generator:
    """Create a generator that calls `model` through a chat-completions endpoint.

    Without an API key, the generator is not configured. Executors send each prompt, including the
    question and its context, to `url`.
    """

    def reply(prompt: str, max_tokens: int) -> str:
        message = {"role": "user", "content": prompt}
        body = json.dumps(
            {"model": model, "max_tokens": max_tokens, "messages": [message]}
        )
        request = urllib.request.Request(
            url, body.encode(), {"Content-Type": "application/json"}
        )
        request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return json.load(response)["choices"][0]["message"]["content"]

    return Generator(name, reply if api_key else None, calls_per_task)
