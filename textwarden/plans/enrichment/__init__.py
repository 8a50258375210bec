"""Match documents against a lexicon and keep the stored matches up to date."""
