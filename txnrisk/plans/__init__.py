"""Jobs that read from and write to storage. Each is one step of the fraud detection pipeline."""
