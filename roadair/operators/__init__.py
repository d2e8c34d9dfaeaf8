"""DataFrame-to-DataFrame transforms. Each accepts batch and streaming input alike where its semantics allow."""
