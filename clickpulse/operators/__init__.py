"""DataFrame building blocks: decoding and validation, sliding windows, played time, consumer offsets."""
