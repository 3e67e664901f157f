"""Annotators: callables that run inside Spark tasks and return one response per prompt in a batch.

`ChatService` calls a language model. `echo_fields` is an offline stub for dry runs.
"""

import json
import os
import sys
import time
import urllib.request
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError

from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An annotator returns None for any prompt it has no response to.
Annotator = Callable[[list[str]], Iterable[str | None]]

_RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)


@dataclass(frozen=True)
class ChatService:
    """Client for a language model served by an HTTP chat-completions endpoint.

    Transient failures are retried with exponential backoff, and the response is None if every attempt fails.
    A non-retryable HTTP error, such as an invalid API key, fails the job. The key is read on each executor from
    the environment variable named by `key_variable`, so it is never serialized with a task or logged.
    """

    url: str
    model: str
    key_variable: str | None = None
    temperature: float = 0.2
    calls_per_task: int = 4
    attempts: int = 4
    timeout_seconds: float = 60.0
    first_pause_seconds: float = 1.0

    def __call__(self, prompts: list[str]) -> list[str | None]:
        unique_prompts = list(dict.fromkeys(prompts))
        with ThreadPoolExecutor(self.calls_per_task) as pool:
            responses = dict(
                zip(unique_prompts, pool.map(self._ask, unique_prompts), strict=True)
            )
        return [responses[prompt] for prompt in prompts]

    def _ask(self, prompt: str) -> str | None:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                with urllib.request.urlopen(
                    self._request(prompt), timeout=self.timeout_seconds
                ) as response:
                    return _parse_reply_text(response.read())
            except HTTPError as error:
                if error.code not in _RETRYABLE_STATUSES:
                    raise
            except (OSError, HTTPException):
                continue
        return None

    def _request(self, prompt: str) -> urllib.request.Request:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        body = {
            "model": self.model,
            "temperature": self.temperature,
            "messages": [{"role": "user", "content": prompt}],
        }
        return urllib.request.Request(self.url, json.dumps(body).encode(), headers)


def echo_fields(prompts: list[str]) -> list[str]:
    """Return each prompt's patient fields on one line, padded with whitespace to mimic a model response.

    The output shows exactly which patient data would be sent to a language model.
    """
    return [" " + _extract_patient_fields(prompt) + "\n" for prompt in prompts]


def _extract_patient_fields(prompt: str) -> str:
    return prompt.partition("\n\n")[2].replace("\n", "; ")


def _parse_reply_text(body: bytes) -> str | None:
    try:
        content = json.loads(body)["choices"][0]["message"]["content"]
    except (ValueError, LookupError, TypeError):
        return None
    return content if isinstance(content, str) else None
