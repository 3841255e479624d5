"""Handwritten secret detection cases modeled on real config files, code and logs. All credentials are fake."""

# (prefix, secret, suffix) tuples for secrets that none of the fixed patterns match.
SECRETS = [
    ("password: ", "Summer!2024", ""),
    ("The wifi password is ", "Blue#Heron77", " until Friday."),
    ("DB_PASS=", "tr0ub4dor&3", ""),
    ('{"user": "ann", "pwd": "', "Winter2019!", '"}'),
    ("mysql --password ", "k8Jd02nVq1x", " --host db1"),
    ("passphrase = '", "Otter$Lake42", "'"),
    ("DATABASE_URL=postgres://app:", "v9Xk2mQp7Lw4", "@db.example.org:5432/shop"),
    ("git clone https://ci:", "h3Nf8sKq0Zr5Tb", "@git.example.org/team/site.git"),
    (
        "curl -H 'Authorization: Bearer ",
        "Jq4mX8vB2nT6yR1cW9kL5pZ3dH7s",
        "' https://example.org",
    ),
    ("Authorization: Basic ", "bWFkZS11cDpub3QtYS1wYXNzd29yZA==", ""),
    ("export SIGNING_KEY=", "9fK2xLq8Vw3Rt7Yb1Nm5Cz0Hd4Gj6Ps", ""),
    ("aws_secret_access_key = ", "t5Yh8/Qw2ErZx7Cv+Bn4Mk9Lp1As3Df6Gj0UiOyT", ""),
    (
        "I pasted ",
        "ghp_R4nd0mT3xtQz7Wk2Lp9Vb5Xc8Hs1Jd6Fg3Ya",
        " into the chat by mistake.",
    ),
    ("x-auth: ", "7c1e9b40d2f6a835", ""),
    ("client = Client('", "sk-Zt6Qw1Er8Ty3Ui5Op2As9Df4Gh7Jk0LxCv", "')"),
    ("<password>", "Xk29dLq0vB7m", "</password>"),
]

NON_SECRETS = [
    "class AbstractSingletonProxyFactoryBean2 extends Object",
    "at org.example.HttpServletRequestWrapperFactory.getInputStream(Wrapper.java:214)",
    "const handleUserProfileImageUploadV2 = async () => {}",
    "call convertUtf8ToBase64String before saving",
    "Please reset your password before 2024-06-30.",
    "The key is under the mat.",
    "password: required",
    "token_count = 4096",
    "primary key (order_id, line_no)",
    "request 3f2b8c1e-9d4a-4e7b-a6c5-0f1e2d3c4b5a took 31 ms",
    "fixed in commit 9fceb02, released as v2.14.1",
    "see https://docs.example.org/guide/getting-started?lang=en#install",
    "postgres://db.example.org:5432/shop",
    "MAX_CONNECTION_POOL_SIZE_PER_HOST=64",
    "/usr/lib/x86_64-linux-gnu/libcrypto.so.3",
    "Donaudampfschifffahrtsgesellschaftskapitän",
    "Summer 2024! Tickets from $19.",
    "IMG_20230714_181502.jpg",
    "order ORD-2024-000183 ships to SW1A 1AA",
    "color: #1a2b3c; margin: 0 12px",
]
