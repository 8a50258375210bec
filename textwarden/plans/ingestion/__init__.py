"""Keep the text and lexicon tables up to date and validate their inputs."""
