"""Access a folder from Python tasks, using the session's storage configuration."""

from collections.abc import Callable
from functools import partial
from urllib.parse import urlsplit

from pyarrow import fs

from wardlake.sources.file_tasks import Store
from wardlake.sources.storage import Location

# Maps Arrow's S3 options to Hadoop config keys, without the `fs.s3a.` prefix.
_S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "role_arn": "assumed.role.arn",
    "region": "endpoint.region",
    "endpoint_override": "endpoint",
}


def store_for_folder(folder: Location) -> Store:
    """Build a `Store` that gives tasks access to the folder, which may not exist yet."""
    return store_for_uri(folder.resolved(), folder.settings)


def store_for_uri(uri: str, get_hadoop_conf: Callable[[str], dict[str, str]]) -> Store:
    """Build a `Store` for a URI, using `get_hadoop_conf` to look up Hadoop properties by prefix.

    S3, Azure and GCS use Arrow's own clients. Any other scheme goes through Hadoop's native library (libhdfs).
    """
    scheme, authority = urlsplit(uri)[:2]
    path = uri.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
    if scheme == "file":
        return Store(fs.LocalFileSystem, path)
    if scheme in ("s3", "s3a", "s3n"):
        s3_conf = get_hadoop_conf("fs.s3a.") | get_hadoop_conf(
            f"fs.s3a.bucket.{authority}."
        )
        options = {
            option: s3_conf[conf_key]
            for option, conf_key in _S3_OPTIONS.items()
            if s3_conf.get(conf_key)
        }
        protocol = (
            "http" if s3_conf.get("connection.ssl.enabled") == "false" else "https"
        )
        return Store(
            partial(fs.S3FileSystem, scheme=protocol, **options), authority + path
        )
    if scheme in ("abfs", "abfss", "wasb", "wasbs"):
        container, host = authority.split("@")
        account_key = get_hadoop_conf("fs.azure.account.key.").get(host)
        return Store(
            partial(fs.AzureFileSystem, host.split(".")[0], account_key=account_key),
            container + path,
        )
    if scheme == "gs":
        return Store(
            partial(
                fs.GcsFileSystem, project_id=get_hadoop_conf("fs.gs.").get("project.id")
            ),
            authority + path,
        )
    return Store(
        partial(
            fs.HadoopFileSystem,
            f"{scheme}://{authority}",
            0,
            extra_conf=get_hadoop_conf(""),
        ),
        path,
    )
