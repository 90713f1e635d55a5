"""DataFrame-to-DataFrame operators: posts, mentions, baselines, spikes, engagement,
messages and ranking. They work unchanged on batch and streaming DataFrames unless
their docstring says otherwise."""
