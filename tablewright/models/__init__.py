"""Language and vision model inference, with response caching, call logging and cost tracking.

Only the model calls run in Python. Prompt construction, response parsing, caching and cost tracking are
DataFrame operations. The caller always supplies the model, as a ``ModelRouter`` over providers.
"""
