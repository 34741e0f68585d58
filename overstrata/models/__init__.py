"""Models that infer data a bank does not supply: segments and missing flags."""
