from netmeter.paths import local_path


def test_local_and_remote_paths():
    # Example paths only.
    assert local_path("/data/lake") == "/data/lake"
    assert local_path("file:/data/lake") == "/data/lake"
    assert local_path("file:///data/lake") == "/data/lake"
    assert local_path("s3a://bucket/lake") is None
