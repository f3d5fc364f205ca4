"""Jobs that turn crawled text into training data: filtering, near-duplicate search, scrubbing, token packing."""
