"""The retail star schema: generators, publishing, audits and business reports."""
