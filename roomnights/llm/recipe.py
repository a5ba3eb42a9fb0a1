"""Production corpus configuration: the source mixture and shard count."""

from roomnights.llm.mixing import WILDCARD, MixtureConfig

N_SHARDS = 8

MIXTURE = MixtureConfig(
    domains={
        "web": tuple(f"src{i}" for i in range(10)),
        "books": tuple(f"src{i}" for i in range(10, 15)),
        "forums": tuple(f"src{i}" for i in range(15, 20)),
    },
    # Weights are relative to sibling nodes and default to 1. The main crawl is src0.
    weights={
        ("web",): 5,
        ("books",): 3,
        ("forums",): 2,
        (WILDCARD, "en"): 3,
        ("web", WILDCARD, "src0"): 4,
    },
    share=0.8,
    max_epochs=2,
    seed=2026,
)
