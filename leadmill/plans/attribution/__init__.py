"""Campaign attribution for leads: rule-based, Markov chain and uplift models."""
